"""How two tokenizers cut the same text: groups of tokens that cover the same bytes, and how often ids meet.

Two tokens are linked where their byte ranges end together. One of them then ends with the other's
bytes, so there are at most as many distinct linked pairs as the tokens of both vocabularies have
suffixes: about 300,000 for vocabularies of 50,000 and 32,000 ids, whatever the size of the corpus. A
minimal perfect hash numbers these pairs, and their counts are a dense vector in that order.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paddock.llm.tables import read_table, sql_type, stored, text_blocks
from paddock.llm.token_ids import SPLIT_PATTERN, vocabulary

#: Texts that are aligned in one go, and about how many bytes of them.
BLOCK_ROWS, BLOCK_BYTES = 2000, 4 << 20
FIRST_COLUMNS = "doc_id {}, n_a long, n_b long, n_groups long, groups_sha256 string, ids_a binary, ids_b binary, pairs binary, counts binary"


def piece_model(path: str | None = None) -> bytes:
    """The sentence-piece model file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class Tokenizers:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, ranks: bytes, pieces: bytes) -> None:
        import sentencepiece
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.byte_level = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = sorted(table, key=table.get)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids by both, or none if the text is empty or either doesn't keep all of its bytes."""
        if text:
            a, b = self.byte_level.encode_ordinary(" " + text), self.pieces.encode(text)
            whole = f" {text}".encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b)):
                return a, b
        return [], []


class Links(NamedTuple):
    """Where linked tokens stand in two lists of ids, and their ids as one number."""

    at_a: np.ndarray
    at_b: np.ndarray
    pairs: np.ndarray


def align(a: np.ndarray, b: np.ndarray, lengths_a: np.ndarray, lengths_b: np.ndarray) -> Links:
    """Links between two lists of ids that spell the same bytes. Several texts may follow one another."""
    ends_a, ends_b = np.cumsum(lengths_a[a]), np.cumsum(lengths_b[b])
    total = ends_a[-1] + 1 if len(a) else 1
    is_end_a, is_end_b = np.zeros(total, bool), np.zeros(total, bool)
    is_end_a[ends_a] = is_end_b[ends_b] = True
    at_a, at_b = np.flatnonzero(is_end_b[ends_a]), np.flatnonzero(is_end_a[ends_b])
    return Links(at_a, at_b, a[at_a].astype(np.int64) << 32 | b[at_b])


class PairHash:
    """A minimal perfect hash of distinct pairs.

    On each level, keys that have a place to themselves get the next numbers; the others go on to the
    next level. The keys are kept by number, so that a pair that was never seen is told apart.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        self.keys = np.empty(len(keys), np.int64)
        left, start = keys, 0
        while len(left):
            size = 2 * len(left)
            place = self._places(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            numbers = np.where(alone, start + np.cumsum(alone) - 1, -1).astype(np.int32)
            own = numbers[place]
            self.keys[own[own >= 0]] = left[own >= 0]
            self.levels.append(numbers)
            left, start = left[own < 0], start + int(alone.sum())

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        mixed = (keys.astype(np.uint64) + salt) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, from 0; -1 for one that the hash wasn't built for."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, numbers in enumerate(self.levels):
            found[left] = numbers[self._places(keys[left], level, len(numbers))]
            left = left[found[left] < 0]
        known = np.flatnonzero(found >= 0)
        found[known[self.keys[found[known]] != keys[known]]] = -1
        return found


def group_digests(a: np.ndarray, b: np.ndarray, links: Links, ends: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; '' for a text without tokens.

    ``ends`` holds the number of ids of both kinds up to the end of each text.
    """
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[links.at_a] = last_b[links.at_b] = 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    parts = np.empty(len(a) + len(b), object)
    parts[np.arange(len(a)) + np.concatenate([[0], links.at_b + 1])[group_a]] = written("|")[a + last_a * WIDTH]
    parts[np.arange(len(b)) + (links.at_a + 1)[group_b]] = written(";")[b + last_b * WIDTH]
    return [hashlib.sha256("".join(parts[start:end].tolist())[:-1].encode()).hexdigest() if end > start else ""
            for start, end in zip([0, *ends.tolist()], ends.tolist())]


WIDTH = 1 << 16


def written(last: str) -> np.ndarray:
    """Every id as text with a comma, then every id with the sign that ends its side of a group."""
    if last not in _WRITTEN:
        _WRITTEN[last] = np.array([f"{i}{sign}" for sign in (",", last) for i in range(WIDTH)], object)
    return _WRITTEN[last]


_WRITTEN: dict[str, np.ndarray] = {}


def tokenized(documents: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """One row per document with its ids by both tokenizers and its groups, and one row per task, without
    groups, with the distinct pairs that the task has linked and how often."""

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers(ranks, pieces)
        lengths_a, lengths_b = (np.array(list(map(len, table))) for table in (both.bytes_a, both.bytes_b))
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            for block in text_blocks([batch], 1, BLOCK_ROWS, BLOCK_BYTES):
                ids = [both.encode(text) for text in block.column(1).to_pylist()]
                a, b = (np.fromiter((i for own in ids for i in own[side]), np.int64) for side in (0, 1))
                n_a, n_b = (np.array([len(own[side]) for own in ids]) for side in (0, 1))
                links = align(a, b, lengths_a, lengths_b)
                text_of = np.repeat(np.arange(len(ids)), n_a)
                digests = group_digests(a, b, links, np.cumsum(n_a + n_b))
                pairs, counts = merged((pairs, counts), np.unique(links.pairs, return_counts=True))
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), pa.array(n_a), pa.array(n_b), pa.array(np.bincount(text_of[links.at_a], minlength=len(ids))),
                     pa.array(digests), *(pa.array([np.array(own[side], "<u2").tobytes() for own in ids]) for side in (0, 1)),
                     *[pa.nulls(len(ids), pa.binary())] * 2], names=NAMES)
        if len(pairs):
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, id_type), *[pa.nulls(1, pa.int64())] * 3, pa.nulls(1, pa.string()), *[pa.nulls(1, pa.binary())] * 2,
                 pa.array([pairs.tobytes()]), pa.array([counts.tobytes()])], names=NAMES)

    return documents.select("doc_id", "text").mapInArrow(first_pass, FIRST_COLUMNS.format(sql_type(documents, "doc_id")))


NAMES = [field.split()[0] for field in FIRST_COLUMNS.split(", ")]


def merged(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of distinct pairs added up."""
    pairs, at = np.unique(np.concatenate([one[0], other[0]]), return_inverse=True)
    return pairs, np.bincount(at, np.concatenate([one[1], other[1]]), len(pairs)).astype(np.int64)


def pair_counts(tasks: DataFrame) -> tuple[PairHash, np.ndarray]:
    """The hash of all distinct pairs, and the corpus-wide count of each by its number.

    ``tasks`` has the pairs and counts of each task. Both are merged in a tree: no executor, nor the driver,
    takes in more than a few vectors at a time.
    """
    found = tasks.rdd.map(lambda r: (np.frombuffer(r["pairs"], np.int64), np.frombuffer(r["counts"], np.int64)))
    depth = 2 + found.getNumPartitions().bit_length() // 3
    table = PairHash(found.treeAggregate(np.empty(0, np.int64), lambda keys, own: np.union1d(keys, own[0]), np.union1d, depth))

    def add(total: np.ndarray, own: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        total[table.numbers(own[0])] += own[1]
        return total

    return table, found.treeAggregate(np.zeros(len(table.keys), np.int64), add, np.add, depth)


def align_tokenizers(documents: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """Per document, how its ids by a byte-level BPE (A) and a sentence-piece model (B) fit together.

    n_a, n_b: its ids; n_groups: the shortest runs of both that cover the same bytes, hashed in
    groups_sha256; n_links: its linked tokens; n_best: those whose pair is the most frequent one of its B id
    in the corpus, ties included; count_sum: the corpus-wide counts of its links' pairs, added up. Texts that
    are null or empty, or that either tokenizer changes, have zeros and ''. Repeated rows give repeated rows.
    """
    both = Tokenizers(ranks, pieces)
    lengths_a, lengths_b = (np.array(list(map(len, table))) for table in (both.bytes_a, both.bytes_b))
    passed = stored(tokenized(documents, ranks, pieces), "token-alignment")
    table, counts = pair_counts(passed.where("pairs is not null").select("pairs", "counts"))
    highest = np.zeros(WIDTH, np.int64)
    np.maximum.at(highest, table.keys & 0xFFFFFFFF, counts)
    is_best = counts == highest[table.keys & 0xFFFFFFFF]

    def second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 5, BLOCK_ROWS, BLOCK_BYTES):
            a, b = (np.frombuffer(b"".join(block.column(side).to_pylist()), "<u2").astype(np.int64) for side in (5, 6))
            links = align(a, b, lengths_a, lengths_b)
            number = table.numbers(links.pairs)
            text_of = np.repeat(np.arange(len(block)), block.column(1).to_numpy())[links.at_a]
            sums = np.zeros(len(block), np.int64)
            np.add.at(sums, text_of, counts[number])
            yield pa.RecordBatch.from_arrays(
                [*block.columns[:4], pa.array(np.bincount(text_of, minlength=len(block))),
                 pa.array(np.bincount(text_of[is_best[number]], minlength=len(block))), pa.array(sums), block.column(4)],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return passed.where("pairs is null").drop("pairs", "counts").mapInArrow(
        second_pass, f"doc_id {sql_type(documents, 'doc_id')}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenized by the byte-level BPE and by the sentence-piece model."""
    return align_tokenizers(read_table(spark, folder, "documents"), vocabulary(), piece_model())
