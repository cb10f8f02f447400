"""SimHash fingerprints of 128 bits, and search within a Hamming radius.

The terms of a text are its pairs of neighbouring words. Each term's hash votes
on every bit, as often as the term occurs; a bit is set where the ones have the
majority. Texts that share most terms differ in few bits.

:func:`within` finds all fingerprints near given ones. Those that differ in at
most ``r`` bits agree in at least two of ``r + 2`` blocks, so every fingerprint
is listed once for each pair of blocks, with that pair in front, and joined on it.

Only Spark's own functions are used. NULL and empty texts share one fingerprint.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colcensus.session import materialise

HALF = 32  # two counters of 32 bits each share one sum
LANES = (1 << HALF) + 1
#: Finds 95 % of copies with one changed word among texts of 100 to 150 words, and more among longer ones.
RADIUS = 10
#: Documents in a stretch of ids that is put in order together.
STRETCH = 2048


def fingerprints(texts: DataFrame, *key: str) -> DataFrame:
    """``key`` with ``high, low``, the halves of the fingerprint of ``text``; keys must be unique."""
    words = F.split(F.coalesce("text", F.lit("")), r"\s+")
    terms = F.transform(F.sequence(F.lit(0), F.size("words") - 1),
                        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1)))
    votes = texts.select(*key, words.alias("words")).select(*key, F.explode(terms).alias("low")).withColumn(
        "high", F.xxhash64("low"))
    sums = [F.sum(F.shiftrightunsigned(part, i).bitwiseAND(F.lit(LANES))).alias(f"{part}_{i}")
            for part in ("high", "low") for i in range(HALF)]
    counted = votes.groupBy(*key).agg(F.count(F.lit(1)).alias("terms"), *sums)

    def bits(part: str) -> Column:
        total = F.lit(0).cast("long")
        for i in range(HALF):
            ones = F.col(f"{part}_{i}")
            for count, place in ((ones.bitwiseAND(F.lit(2 ** HALF - 1)), i), (F.shiftrightunsigned(ones, HALF), i + HALF)):
                total = total.bitwiseOR(F.shiftleft((2 * count > F.col("terms")).cast("long"), place))
        return total.alias(part)

    return counted.select(*key, bits("high"), bits("low"))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def likeness(*halves: Column) -> Column:
    return 1 - distance(*halves) / 128.0


def as_text(high: Column, low: Column) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(x), 16, "0") for x in (high, low))))


def within(queries: DataFrame, stored: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a query and a stored fingerprint (``high, low`` each) that differ in at most ``radius`` bits.

    Returns ``high, low, other_high, other_low, distance``. Equal fingerprints count once on each side.
    """
    blocks = []
    for part, n in (("high", (radius + 2) // 2), ("low", (radius + 3) // 2)):
        ends = [64 * k // n for k in range(n + 1)]
        # All but the bits of one block are masked out; the mask is a signed number.
        blocks += [F.col(part).bitwiseAND(F.lit(((1 << b) - (1 << a) + 2 ** 63) % 2 ** 64 - 2 ** 63)) for a, b in zip(ends, ends[1:])]

    def tables(rows: DataFrame) -> DataFrame:
        keys = [F.xxhash64(F.lit(k), *pair) for k, pair in enumerate(combinations(blocks, 2))]
        return rows.select("high", "low").distinct().select("high", "low", F.explode(F.array(*keys)).alias("key"))

    others = tables(stored).withColumnsRenamed({"high": "other_high", "low": "other_low"})
    pairs = tables(queries).join(others, "key").withColumn(
        "distance", distance(F.col("high"), F.col("low"), F.col("other_high"), F.col("other_low")))
    return pairs.where(F.col("distance") <= radius).drop("key").distinct()


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id, place, text`` of each document with ``next_place, next_text`` of the next one by id, the first after the last.

    ``place`` is the id; documents without one come last. Ids are cut into
    stretches of about ``STRETCH`` documents, each of which also gets the first
    document of the stretch after it. So no task orders the whole table.
    """
    rows = documents.select("doc_id", F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    span = documents.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()
    least, most, count = (x or 0 for x in span)
    width = max(1.0, (most - least + 1) * STRETCH / max(count, 1))
    rows = rows.withColumn("stretch", F.floor(F.col("place") / F.lit(width)))
    heads = rows.groupBy("stretch").agg(F.min("place").alias("place"))
    everywhere = Window.orderBy("stretch")  # one row for each stretch
    before = F.coalesce(F.lag("stretch").over(everywhere),
                        F.max("stretch").over(Window.partitionBy(F.lit(0)))).alias("stretch")
    guests = rows.drop("stretch").join(materialise(heads.select("place", before), "stretches"), "place")
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    order = Window.partitionBy("stretch").orderBy("guest", "place", F.xxhash64("text"))
    return (both.withColumn("next_place", F.lead("place").over(order)).withColumn("next_text", F.lead("text").over(order))
            .withColumn("row", F.row_number().over(order)).where("NOT guest").drop("guest"))
