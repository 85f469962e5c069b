"""One-permutation MinHash fingerprints as column expressions.

Each shingle is hashed once; the top bits of the hash choose one of 256 bins and the least hash in a bin
stands for it. An empty bin borrows from another, chosen by a hash of its own number, so that equal sets
borrow alike. Four low-order bits of each bin are kept, 128 bytes a document in all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import lower_ascii, stored

BINS, BITS = 256, 4
WORDS = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
#: Bins that an empty bin tries before it compares all bins in use.
TRIES = 8


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; fewer words make one shingle, and none make none."""
    words = F.regexp_extract_all(lower_ascii(text), F.lit(WORDS), F.lit(0))

    def runs(h: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - SHINGLE_WORDS, F.lit(0))),
                           lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(SHINGLE_WORDS))))
        return F.when(F.size(h) > 0, each).otherwise(F.array().cast("array<long>"))

    return with_value(F.transform(words, lambda w: F.xxhash64(w)), runs)


def bin_of(value: Column) -> Column:
    """Bin, from 0, of a hash; ascending hashes have ascending bins."""
    return (F.shiftright(value, 56) + BINS // 2).cast("int")


def binned(hashes: Column) -> Column:
    """The least hash of each bin in use, ascending."""
    return with_value(F.sort_array(hashes), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (F.shiftright(x, 56) != F.shiftright(F.get(s, i - 1), 56))))


def densified(least: Column) -> Column:
    """The low-order bits of all bins, with empty ones filled."""
    none = F.lit(None).cast("long")
    low = 2**BITS - 1

    def spread(used: Column) -> Column:
        before = lambda i: F.when(i == 0, F.lit(-1)).otherwise(bin_of(F.get(used, i - 1)))
        parts = F.transform(used, lambda x, i: F.concat(F.array_repeat(none, bin_of(x) - before(i) - 1), F.array(x)))
        filled = F.concat(F.flatten(parts), F.array_repeat(none, BINS - 1 - bin_of(F.element_at(used, -1))))
        return with_value(filled, lambda bins: F.transform(bins, lambda x, i: F.coalesce(x, borrowed(bins, i), nearest(used, i)).bitwiseAND(low)))

    def borrowed(bins: Column, i: Column) -> Column:
        tries = F.transform(F.sequence(F.lit(1), F.lit(TRIES)), lambda t: F.get(bins, F.pmod(F.hash(i, t), F.lit(BINS))))
        return F.get(F.filter(tries, lambda x: x.isNotNull()), F.lit(0))

    def nearest(used: Column, i: Column) -> Column:
        return F.array_min(F.transform(used, lambda x: F.struct(F.hash(i, bin_of(x)).alias("h"), x.alias("x"))))["x"]

    return F.when(F.size(least) > 0, spread(least)).otherwise(F.array_repeat(F.lit(0).cast("long"), BINS))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as 16 longs of 16 bins each.

    Equal texts have equal fingerprints. Null counts as empty; texts without words all have zeros.
    """
    per_long = 64 // BITS
    pack = lambda bins: F.transform(F.sequence(F.lit(0), F.lit(BINS // per_long - 1)), lambda k: F.aggregate(
        F.slice(bins, k * per_long + 1, F.lit(per_long)), F.lit(0).cast("long"), lambda a, x: F.shiftleft(a, BITS).bitwiseOR(x)))
    return with_value(with_value(binned(shingles(text)), densified), pack)


def as_text(print_: Column) -> Column:
    """A fingerprint as 256 hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' sets, from 0 to 1.

    Bins of unlike sets agree by chance once in 16; the estimate is corrected for that.
    """
    ones = F.lit(0x1111111111111111)

    def differing(x: Column) -> Column:
        return F.bit_count((x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseOR(F.shiftrightunsigned(x, 3))).bitwiseAND(ones))

    unlike = F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda n, x: n + differing(x))
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (1 - unlike / F.lit(BINS) - chance) / (1 - chance))


def compare_versions(texts: DataFrame) -> DataFrame:
    """How alike each text is to its edited version and to the text that follows it.

    Takes key (unique), next_key, doc_id, text and edited. Returns one row for each: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. Ids may be null or repeat;
    null texts count as empty.
    """
    text, edited = F.coalesce("text", F.lit("")), F.coalesce("edited", F.lit(""))
    made = stored(texts.select(
        "key", "next_key", "doc_id", F.char_length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        fingerprint(text).alias("own"), fingerprint(edited).alias("changed")), "fingerprints")
    following = made.select(F.col("key").alias("next_key"), F.col("own").alias("following"))
    return made.join(following, "next_key").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("following")).alias("near_next"))
