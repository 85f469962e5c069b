"""Toxicity by weak supervision.

Many weak voters (small word lexicons and surface patterns) vote on documents. A generative model finds
how accurate each voter is and which ones repeat each other, and turns the votes into probabilities.
A linear classifier is then trained on those, so that documents no voter knows get a score too.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import read_table, sql_type, stored

WORD = re.compile(r"[^\W\d_]+")
#: Surface patterns that vote toxic where they occur.
PATTERNS = {
    "shouting": re.compile(r"\b[A-Z]{4,}(?:\s+[A-Z]{4,})+\b"),
    "exclamation": re.compile(r"[!?]{3,}"),
    "censored": re.compile(r"\b\w+[*#@$%]{2,}\w*"),
    "threat": re.compile(r"\b(?:shut up|go away|hate you|kill you)\b", re.I),
}

LEXICONS = 16
#: Words that get a weight of their own, the strongest; all others count by what the labels say of them.
OWN_WEIGHTS = 512
#: The most labelled documents that the models are fitted on; of more, those with the lowest hashes of
#: their ids. Words are counted over all labelled documents.
TRAINING_ROWS = 30_000
#: Documents without a label that the models are fitted on as well, chosen in the same way.
UNLABELLED_ROWS = 5_000
#: A task passes its word counts on when it has so many different words.
WORDS_HELD = 200_000


class ToxicityModel(NamedTuple):
    """What scoring needs: the weight of each word and pattern found in a text, and the bias."""

    words: dict[str, float]
    patterns: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        text = text or ""
        total = self.bias + sum(map(self.words.get, self.words.keys() & set(WORD.findall(text.lower()))))
        total += sum(w for name, w in self.patterns.items() if w and PATTERNS[name].search(text))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def distinct_words(documents: DataFrame) -> DataFrame:
    """doc_id and the different words of each document, joined by spaces; much less than its text."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, len(whole), 1000)):
                found = [" ".join(set(WORD.findall((t or "").lower()))) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=["doc_id", "words"])

    return documents.select("doc_id", "text").mapInArrow(words, f"doc_id {sql_type(documents, 'doc_id')}, words string")


def telling_words(labelled: DataFrame) -> dict[str, float]:
    """Words that toxic documents use more often, the strongest first, with the log of how much likelier
    each is in a toxic document.

    Counts documents, over all the given rows (words, toxic), but toxic ones with the same words only once:
    else every word of a copied document would look like an insult. A word's evidence is the logarithm of how
    unlikely its counts are by chance; it must be so high that chance would lift one word of the corpus there
    at most. Only such words reach the driver: the insults of a language, however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean, toxic, copies = Counter(), Counter(), {}
        documents = [0, 0]

        def found() -> Iterator[pa.RecordBatch]:
            words = list(clean.keys() | toxic.keys())
            columns = [words, *([own[w] for w in words] for own in (clean, toxic)), [copies.get(w, 0) for w in words]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), *[pa.int64()] * 3))], names=["word", "b", "a", "seen"])
            for own in (clean, toxic, copies):
                own.clear()

        for batch in batches:
            for words, is_toxic in zip(*(c.to_pylist() for c in batch.columns)):
                own = words.split()
                (toxic if is_toxic else clean).update(own)
                documents[is_toxic] += 1
                if is_toxic:
                    # Documents fall into 63 classes by their words; the number of classes tells how many differ.
                    place = 1 << zlib.crc32(" ".join(sorted(own)).encode()) % 63
                    for word in own:
                        copies[word] = copies.get(word, 0) | place
                if len(clean) + len(toxic) >= WORDS_HELD:
                    yield from found()
        # The empty word stands in every document.
        clean[""], toxic[""] = documents
        yield from found()

    counts = labelled.select("words", "toxic").mapInArrow(count, "word string, b long, a long, seen long")
    counts = stored(counts.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("a", "b")), F.bit_or("seen").alias("seen")).where("a >= 2 or word = ''"), "word-counts")
    totals = counts.where("word = ''").first()
    bad, good = (totals["a"], totals["b"]) if totals else (0, 0)
    classes = F.bit_count("seen")
    differing = F.when(classes < 63, F.round(-63 * F.log(1 - classes / 63))).otherwise(F.col("a"))
    counts = counts.withColumn("a", F.least("a", differing))
    a, b, share = F.col("a"), F.col("b"), bad / max(bad + good, 1)
    expected = (a + b) * share
    evidence = a * F.log(a / expected) + F.when(b > 0, b * F.log(b / (a + b - expected))).otherwise(0)
    telling = counts.where((F.col("word") != "") & (a > expected)).withColumn("evidence", evidence)
    least = float(np.log(max(telling.count(), 1)))
    return {r["word"]: float(np.log((r["a"] + 0.5) / (bad + 1) / ((r["b"] + 1) / (good + 1))))
            for r in telling.where(F.col("evidence") > least).orderBy(F.desc("evidence"), "word").collect()}


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of the toxic class per row, from a two-class generative model of 0/1 votes.

    Expectation-maximisation finds how often each voter fires in either class, and from that the labels
    that are unknown (NaN); known ones stay as they are. Voters that agree beyond what the classes explain
    are correlated; each one's evidence is divided by how many voters it stands for.
    """
    unknown = np.isnan(labels)
    p = np.where(unknown, np.nanmean(labels), labels).clip(0.001, 0.999)
    share = np.ones(votes.shape[1])
    for at in range(rounds if unknown.any() else 0):
        mass = np.array([(1 - p).sum(), p.sum()]) + 2
        fires = np.stack([(votes * (1 - p)[:, None]).sum(0) + 0.1, (votes * p[:, None]).sum(0) + 0.1]) / mass[:, None]
        if at == rounds // 2:
            rest = votes - ((1 - p)[:, None] * fires[0] + p[:, None] * fires[1])
            spread = np.sqrt((rest**2).mean(0)) + 1e-6
            alike = np.abs(rest.T @ rest / len(votes) / spread / spread[:, None])
            share = 1 / np.where(alike > 0.2, alike, 0).sum(0).clip(1)
        prior = np.log(mass[1] / mass[0])
        evidence = votes * np.log(fires[1] / fires[0]) + (1 - votes) * np.log((1 - fires[1]) / (1 - fires[0]))
        p = np.where(unknown, 1 / (1 + np.exp(-np.clip(prior + evidence @ share, -30, 30))), p)
    return p


def fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 0.05, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model for soft targets, by Newton's method with a ridge penalty."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.r_[np.full(x.shape[1] - 1, penalty * 10), 1e-3]
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), x.T @ (target - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-5:
            break
    return w[:-1], w[-1]


def train_toxicity(documents: DataFrame, labels: DataFrame, trains: Column, most_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the documents for which ``trains`` (over doc_id) holds.

    Word statistics use all labelled ones; the two models are fitted on at most ``most_rows`` of these and
    ``UNLABELLED_ROWS`` others, a fixed random choice. Without any toxic example every document scores low.
    """
    known = labels.where(trains & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # Merged at any size, so that disk use grows in proportion to the documents.
    likelier = telling_words(distinct_words(documents.where(trains)).join(known.hint("merge"), "doc_id"))
    few = lambda rows, most: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    others = few(documents.where(trains).select("doc_id"), UNLABELLED_ROWS).join(known.hint("merge"), "doc_id", "left_anti")
    chosen = stored(few(known, most_rows).unionByName(others, allowMissingColumns=True), "training-labels")
    chosen_documents = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {w: i for i, w in enumerate(likelier)}
        for batch in batches:
            found = [sorted(place[w] for w in place.keys() & set(WORD.findall((t or "").lower())))
                     + [len(place) + i for i, p in enumerate(PATTERNS.values()) if p.search(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["toxic", "found"])

    rows = chosen_documents.select("toxic", "text").mapInArrow(features, "toxic int, found array<int>").toPandas()
    toxic = rows["toxic"].to_numpy(float)
    if not likelier or not (toxic == 1).any():
        return ToxicityModel({}, {}, -3.0)
    # Words are dealt over the lexicons by rank, so every lexicon has strong and weak ones.
    own, statistics = min(OWN_WEIGHTS, len(likelier)), np.array([*likelier.values(), *[0.0] * len(PATTERNS)])
    x = np.zeros((len(rows), own + len(PATTERNS) + 1), np.float32)
    votes = np.zeros((len(rows), LEXICONS + len(PATTERNS)), np.float32)
    for i, found in enumerate(np.asarray(f, int) for f in rows["found"]):
        word, pattern = found[found < len(likelier)], found[found >= len(likelier)] - len(likelier)
        x[i, word[word < own]] = x[i, own + pattern] = votes[i, word % LEXICONS] = votes[i, LEXICONS + pattern] = 1
        # The last column adds up what the labels say of all the document's words.
        x[i, -1] = statistics[word].sum()
    weights, bias = fit_linear(x, posterior_labels(votes, toxic))
    # The penalty keeps the weights of rare words low; the labels show how far to stretch all scores again.
    labelled = ~np.isnan(toxic)
    (scale,), shift = fit_linear((x[labelled] @ weights + bias)[:, None], toxic[labelled])
    weights, bias = weights * scale, bias * scale + shift
    of_words = weights[-1] * statistics[:len(likelier)]
    of_words[:own] += weights[:own]
    return ToxicityModel(dict(zip(likelier, map(float, of_words))), dict(zip(PATTERNS, map(float, weights[own:-1]))), float(bias))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document; null and empty texts get the model's base score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, len(whole), 1000)):
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([model.score(t) for t in batch.column(1).to_pylist()], pa.float64())],
                                                 names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {sql_type(documents, 'doc_id')}, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with their columns as they are."""

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(model.score)

    return documents.where(score("text") < threshold)


def held_out_fifth() -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document; a fifth of the labels is held out."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_toxicity(documents, labels, ~held_out_fifth())
    return score_toxicity(documents, model).select(
        "doc_id", held_out_fifth().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
