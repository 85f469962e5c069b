"""Corpus jobs against brute force, on rows made up for the tests; the credentials are invented."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import (
    chunk_dedup,
    curve_shards,
    decontamination,
    minhash,
    row_packing,
    secret_ownership,
    stream_packing,
    tables,
    token_ids,
    toxicity,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, row_number string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def documents(spark, texts: list[str | None]):
    """Documents with nulls in other columns and with column names that the jobs use themselves."""
    return spark.createDataFrame([(i, t, None if i % 3 else "en", None if i % 4 else "s", len(t or "")) + ("x", None) for i, t in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def odd(spark):
    long_text = prose(1, 30_000)
    return documents(spark, [None, "", " \n", "one", prose(2, 80), prose(2, 80), long_text, long_text + " end", "ÄÖ ſK 漢字 " + prose(3, 20)])


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_pieces_rebuild_each_document_and_match_the_whole_vocabulary(odd):
    from tokenizers import Tokenizer
    import os

    ranks = token_ids.vocabulary()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up text that spells the special token.
    odd = odd.union(documents(odd.sparkSession, ["one<|endoftext|> two <|endoftext|>"]).withColumn("doc_id", F.lit(9).cast("long")))
    rows = token_ids.token_pieces(odd, ranks, with_ids=True).orderBy("doc_id", "piece").collect()
    for doc in odd.collect():
        own = [r for r in rows if r["doc_id"] == doc["doc_id"]]
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u2").tolist()
        assert ids == [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        assert all(r["length"] == 1024 for r in own[1:])


def test_stream_packing_is_gapless(odd, no_documents):
    rows = stream_packing.pack_documents(odd, token_ids.vocabulary()).collect()
    by_row: dict[int, list] = {}
    for r in rows:
        by_row.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_row.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), [*sorted(parts)[1:], (sum(n for _, n in parts), 0)]))
        assert sum(n for _, n in parts) <= 1024
    assert stream_packing.pack_documents(no_documents, token_ids.vocabulary()).isEmpty()


def test_packing_plan_equals_best_fit_decreasing():
    rng = random.Random(5)
    lengths = sorted((rng.choice([1, 7, rng.randint(1, 64)]) for _ in range(700)), reverse=True)
    free: list[int] = []
    for n in lengths:
        fitting = [f for f in free if f >= n]
        if fitting:
            free[free.index(min(fitting))] -= n
        else:
            free.append(64 - n)
    plan = row_packing.packing_plan(Counter(lengths), 64)
    used: Counter = Counter()
    for run, after in zip(plan, [*plan[1:], None]):
        end = after.first_rank if after and after.length == run.length else Counter(lengths)[run.length]
        for i in range(end - run.first_rank):
            used[run.first_row + i // run.per_row] += run.length
    assert sorted(used.values()) == sorted(64 - f for f in free)


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    place = curve_shards.hilbert_index(cells, 3)
    ordered = cells[np.argsort(place)]
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(ordered, axis=0)).sum(1) == 1).all()


def test_shards_differ_by_one_row(odd, no_documents):
    by = {"source": F.col("source"), "length": F.col("n_chars")}
    rows = curve_shards.curve_shards(odd, by, 4).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert sum(sizes.values()) == 9 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert curve_shards.curve_shards(no_documents, by, 4).isEmpty()


def test_shards_tell_sources_with_a_long_common_start_apart(spark):
    rows = documents(spark, [str(i) for i in range(80)]).withColumn("source", F.concat(F.lit("wikipedia_"), (F.col("doc_id") % 4).cast("string")))
    shards = curve_shards.curve_shards(rows, {"source": F.col("source")}, 4).collect()
    assert len({(r["shard"], r["doc_id"] % 4) for r in shards}) == 4


@pytest.mark.parametrize("strings", [7, 1000])
def test_strings_are_cut_at_the_quantiles_of_all_rows(spark, strings):
    texts = sorted(f"{i * 7919 % 12_007:05}" if i % 3 else "06000" for i in range(12_007))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, source string")
    cuts = sorted({texts[len(texts) * i // 4] for i in range(1, 4)})
    placed = rows.select("source", curve_shards.text_order(rows, "source", 2, strings * 10).alias("place")).collect()
    assert all(r["place"] == sum(r["source"] >= cut for cut in cuts) for r in placed)


def test_shared_secrets_are_examples_and_own_ones_are_redacted(spark):
    shared, own = "password = example-of-all", "token: 0123456789abcdef0123456789abcdef"  # made up
    rows = spark.createDataFrame([(i, f"ß {shared}", "en", f"s{i}") for i in range(4)] + [(9, f"x {own} y", None, None), (10, None, "en", "s1")],
                                 "doc_id long, text string, lang string, source string")
    found = {r["doc_id"]: r for r in secret_ownership.document_secrets(rows, F.col("source"), F.col("lang")).collect()}
    assert found[0]["spans"] == f"assign:2:{2 + len(shared)}" and found[0]["n_example"] == 1
    assert found[9]["spans"] == "assign:2:41,hex:9:41" and found[9]["n_live"] == 2
    assert found[10]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    texts = {r["doc_id"]: r["text"] for r in secret_ownership.redact_secrets(rows, F.col("source"), F.col("lang")).collect()}
    assert texts[9] == "x [secret] y" and texts[0] == f"ß {shared}" and texts[10] is None


def test_benchmark_windows_short_items_and_cut_passages(spark, odd):
    item = prose(7, 20)
    rows = documents(spark, [f"{prose(8, 9)}. {item.upper()}! {prose(9, 3)}", "Tiny item", None, prose(10, 300)])
    items = spark.createDataFrame([(1, item), (2, "tiny ITEM"), (3, ""), (4, None), (5, item)], "item_id int, text string")
    found = {r["doc_id"]: r for r in decontamination.contamination(rows, items).collect()}
    assert list(found[0]["hit_words"]) == list(range(9, 29)) and found[0]["item_ids"] == ["1", "5"]
    assert list(found[1]["hit_words"]) == [0, 1] and found[2]["n_words"] == 0 and not found[3]["hit_words"]
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(rows, items).collect()) == [2, 3]
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_passages(rows, items).collect()}
    assert cut[0] == f"{prose(8, 9)}! {prose(9, 3)}" and cut[1] == ""
    assert decontamination.drop_contaminated(odd, items.limit(0)).count() == 9


def benchmark_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force_overlap(text, items):
    """Words of a text inside windows of 13 words, or inside whole shorter items, and the items they are from."""
    own, hit, ids = benchmark_words(text), set(), set()
    for item_id, item in items:
        other = benchmark_words(item)
        n = min(len(other), 13)
        windows = {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                ids.add(str(item_id))
    return len(own), sorted(hit), sorted(ids)


@pytest.mark.parametrize("set_size", [decontamination.SET_SIZE, 3])
def test_benchmark_overlap_equals_brute_force(spark, odd, no_documents, set_size):
    """Small benchmarks travel with the plan and large ones are joined; both must find the same."""
    shared = prose(21, 40)
    words = shared.split()
    texts = [
        f"{prose(22, 30)} {shared} {prose(23, 5)}", " ".join(words[5:17]), " ".join(words[5:18]), f"{shared}. {shared}", "two WORDS two words",
        "漢字 Ä ß", None, "", " ".join(["ab"] * 30), prose(24, 50)]
    items = [(1, shared.upper()), (2, "two words"), (3, "漢字 Ä"), (4, None), (5, ""), (6, " ".join(["ab"] * 20)), (7, shared), (7, "two words")]
    rows = documents(spark, texts)
    rows = rows.unionByName(rows)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.contamination(rows, benchmark, set_size=set_size).collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        assert (r["n_words"], list(r["hit_words"]), list(r["item_ids"])) == brute_force_overlap(texts[r["doc_id"]], items), r["doc_id"]
    assert decontamination.contamination(no_documents, benchmark, set_size=set_size).count() == 0
    assert decontamination.contamination(odd, benchmark.limit(0), set_size=set_size).filter(F.size("hit_words") > 0).count() == 0


def test_superseded_tables_are_deleted(spark):
    import os

    kept, _ = tables.stored_for_now(spark.range(3).toDF("a"), "kept")
    rows, delete = tables.stored_for_now(spark.range(3).toDF("a"), "superseded")
    folder = os.path.dirname(rows.inputFiles()[0].removeprefix("file://"))
    delete()
    assert not os.path.exists(folder) and kept.count() == 3


def test_repeated_passages_survive_shifts(spark, no_documents):
    passage = prose(40, 70)
    rows = documents(spark, [f"{prose(41, 33)} {passage} {prose(42, 40)}", prose(43, 200), f"x {passage}", None, ""])
    assert {r["doc_id"] for r in chunk_dedup.repeated_passages(rows).collect()} == {0, 2}
    kept = {r["doc_id"]: r["text"] for r in chunk_dedup.cut_copies(rows).collect()}
    assert sum(len(t or "") for t in kept.values()) < sum(len(r["text"] or "") for r in rows.collect()) - 250
    assert kept[1] == prose(43, 200) and kept[3] is None
    assert chunk_dedup.repeated_passages(no_documents).isEmpty()


def test_row_numbers_of_large_partitions_stay_apart(spark):
    large, small = (spark.range(0, n, 1, 1).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text")) for n in (2**20 + 9, 9))
    rows = chunk_dedup.chunk_digests(large.union(small)).where("row_number is not null")
    assert rows.agg(F.count_distinct("row_number")).first()[0] == 2**20 + 18


def test_a_word_repeated_all_along_is_a_passage():
    # Made-up junk: the same word over and over, at other places in the two texts.
    texts = [f"{prose(44 + i, 20 + i)}\n" + "onthor " * (60 + i) for i in range(2)]
    chunks = []
    for text in texts:
        ends = chunk_dedup.chunk_ends(text.encode())
        assert ends[-1] == len(text) and ends == sorted(set(ends))
        chunks.append({text[a:b] for a, b in zip([0, *ends], ends)})
    assert any("onthor" in chunk for chunk in chunks[0] & chunks[1])


def test_fingerprints_estimate_jaccard(spark):
    words = prose(50, 1000).split()
    rows = spark.createDataFrame([(" ".join(words), " ".join([*words[:750], *prose(51, 250).split()])), ("a b", "A\tB"), (None, "")], "a string, b string")
    near = [r[0] for r in rows.select(minhash.likeness(minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b")))).collect()]
    assert abs(near[0] - 746 / 1246) < 0.15 and near[1:] == [1.0, 1.0]


def test_versions_are_compared_row_by_row(spark):
    text, other = prose(80, 300), prose(81, 300)
    rows = [(1, 2, 7, text, text), (2, 3, 7, text, other), (3, 4, None, other, None), (4, 1, 7, None, "")]
    found = minhash.compare_versions(spark.createDataFrame(rows, "key long, next_key long, doc_id long, text string, edited string")).collect()
    near = sorted((r["doc_id"] or 0, r["n_chars"], r["near_edited"] > 0.5, r["near_next"] > 0.5) for r in found)
    assert near == sorted([(7, len(text), True, True), (7, len(text), False, False), (0, len(other), False, False), (7, 0, True, False)])


def test_toxicity_generalises_to_held_out_documents(spark, odd):
    rng = random.Random(2)
    bad = ["blorgh", "snarfle", "grumpf", "zonkers"]  # made-up insults
    texts = [prose(i, 40) + (" " + " ".join(rng.sample(bad, 2)) if i % 5 == 0 else "") for i in range(300)]
    rows = documents(spark, texts)
    labels = rows.select("doc_id", F.when(F.col("doc_id") % 5 == 0, 1).otherwise(0).alias("toxic"))
    model = toxicity.train_toxicity(rows, labels, F.col("doc_id") < 200)
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in toxicity.score_toxicity(rows, model).collect() if r["doc_id"] >= 200]
    assert sum(right) >= 95
    assert toxicity.drop_toxic(odd, model).count() == 9
    untrained = toxicity.train_toxicity(rows, labels.limit(0), F.lit(True))
    assert untrained.score(None) < 0.5


def test_toxicity_knows_words_that_only_labels_beyond_the_fitted_rows_show(spark):
    # Made-up insults: four are common; "blorgh" stands in 12 documents, none of which the models are fitted on.
    rng, bad = random.Random(3), ["snarfle", "grumpf", "zonkers", "twazzle"]
    ids = [r[0] for r in spark.range(600).orderBy(F.xxhash64("id"), "id").collect()]
    insults = {i: "blorgh" if at >= 588 else " ".join(rng.sample(bad, rng.randint(1, 2))) if at % 5 == 0 else "" for at, i in enumerate(ids)}
    rows = documents(spark, [f"{prose(i, 40)} {insults[i]}" for i in range(600)])
    labels = spark.createDataFrame([(i, int(bool(words))) for i, words in insults.items()], "doc_id long, toxic int")
    model = toxicity.train_toxicity(rows, labels, F.lit(True), most_rows=300)
    assert model.score(f"{prose(900, 40)} blorgh") >= 0.5 > model.score(prose(900, 40))


def test_toxicity_finds_insults_that_are_rare(spark):
    # Made-up insults, each in 15 documents that are clean otherwise; a document is copied many times.
    rng = random.Random(8)
    insults = [f"zx{prose(500 + i, 1)}{i}q".translate(str.maketrans("0123456789", "mnoprstuvw")) for i in range(200)]
    texts = [(prose(i, 30), 0) for i in range(12_000)] + [(f"{prose(20_000 + i, 30)} {insults[i % 200]}", 1) for i in range(3_000)] + [(prose(99_999, 30), 1)] * 40
    rng.shuffle(texts)
    rows = documents(spark, [t for t, _ in texts])
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(texts)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(rows, labels, ~toxicity.held_out_fifth())
    scores = {r["doc_id"]: r["score"] >= 0.5 for r in toxicity.score_toxicity(rows, model).where(toxicity.held_out_fifth()).collect()}
    found = [scores[i] for i, (text, _) in enumerate(texts) if i in scores and text.split()[-1] in insults]
    flagged = [scores[i] for i, (_, toxic) in enumerate(texts) if i in scores and not toxic]
    assert sum(found) >= 0.95 * len(found) and sum(flagged) <= 0.01 * len(flagged)
