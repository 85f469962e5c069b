"""Alignment of two tokenizers against a plain count over all links."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from paddock.llm import token_alignment
from paddock.llm.token_ids import vocabulary

# Made-up texts; one spells a special token, one has characters that only bytes can spell.
TEXTS = [None, "", " ", "one two  three\n\nfour", "don't  stop<|endoftext|>now", "Zürich 漢字 \U0001f3c1 é", "naïve café " * 50, "naïve café " * 50,
         "\x00\x01 tab\there", "<s> </s> <unk> <0x41> ▁", "x" * 3000, "1234567890 " * 40, "the cat sat on the mat. " * 20_000]


def expected():
    """n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256 for each text."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The printable stand-ins of the byte-level vocabulary: printable bytes stand for themselves, others follow from 256.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    links, rows = [], []
    for text in TEXTS:
        whole = f" {text or ''}".encode()
        a, b = byte_level.encode(f" {text}", add_special_tokens=False) if text else None, pieces.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in t) for t in a.tokens] if a else []
        bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, pieces.id_to_piece(i)) for i in b)]
        if not text or not b"".join(bytes_a) == whole == b"".join(bytes_b):
            links.append([])
            rows.append((0, 0, 0, ""))
            continue
        groups, group, found, j, end_b = [], ([], []), [], 0, 0
        end_a = 0
        for i, token in zip(a.ids, bytes_a):
            group[0].append(i)
            end_a += len(token)
            while end_b < end_a:
                group[1].append(b[j])
                end_b += len(bytes_b[j])
                j += 1
            if end_b == end_a:
                groups.append(group)
                found.append((i, b[j - 1]))
                group = ([], [])
        links.append(found)
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((len(a.ids), len(b), len(groups), hashlib.sha256(shown.encode()).hexdigest()))
    counts = Counter(pair for found in links for pair in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(n_a, n_b, n, len(found), sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found), digest)
            for (n_a, n_b, n, digest), found in zip(rows, links)]


@pytest.mark.parametrize("block", [1, 4 << 20])
def test_alignment_equals_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block)
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, pairs string").repartition(3)
    rows = token_alignment.align_tokenizers(documents, vocabulary(), token_alignment.piece_model()).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == expected()
    assert token_alignment.align_tokenizers(documents.limit(0), vocabulary(), token_alignment.piece_model()).isEmpty()


def test_pair_hash_is_minimal_and_knows_strangers():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**47, 50_000))
    table = token_alignment.PairHash(keys[::2])
    assert sorted(table.numbers(keys[::2])) == list(range(len(keys[::2])))
    assert (table.numbers(keys[1::2]) == -1).all()
    assert len(token_alignment.PairHash(keys[:0]).numbers(keys)) == len(keys)
