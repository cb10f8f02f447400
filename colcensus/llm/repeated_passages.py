"""Removal of long byte strings that occur more than once in a collection.

Every byte that is part of a repeated string of ``LENGTH`` bytes is removed. A
suffix array of all texts would show the repeats as neighbours with a long
common prefix; here only a few suffixes are looked at, chosen by what they
contain, so that the work spreads over tasks by plain grouping and joins:

1. In each stretch of ``LENGTH`` bytes the ``GRAM``-byte string with the least
   hash is an anchor. Two equal stretches have the same anchor at the same place,
   so every repeat contains an anchor that occurs twice.
2. Around an anchor that occurs twice lies all that a repeat with it can reach.
   Where these surroundings are equal to others as a whole, all of them repeat.
3. Of the others, every stretch that holds the anchor is looked up among those at
   the same place in all surroundings of that anchor, by its hash. This takes time
   in proportion to the surroundings, however many one anchor has. Those of a very
   common anchor go to several tasks, each for a part of the places.

Places are held by the text's hash and length, so copies of a text count as
occurrences but are worked on once. NULL is an empty text; texts shorter than
``LENGTH`` stay whole, and no match goes past the end of a text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colcensus.functions.udf_support import ship_by_value
from colcensus.llm.text import BASE, RangeHasher, chunks, flat_bytes, large_text, mix
from colcensus.session import materialise

ship_by_value(__name__)

LENGTH, GRAM = 200, 50
STARTS = LENGTH - GRAM + 1  # of grams in a stretch; an anchor's surroundings begin up to STARTS - 1 bytes before it
#: Surroundings of one anchor for each part of the places, and about how many are looked at in one call.
PART, CALL = 10_000, 4000
ANCHORS = "array<struct<gram:bigint,around:bigint,place:int>>"
ANCHOR_TYPE = pa.struct([("gram", pa.int64()), ("around", pa.int64()), ("place", pa.int32())])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place in ``data``, gram hash and hash of the surroundings of every anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    hasher = RangeHasher(data)
    at = np.arange(len(data) - GRAM + 1)
    least = (hasher(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while width * 2 <= STARTS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(data) - LENGTH + 1], least[STARTS - width:])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    whole = np.arange(len(least)) + LENGTH <= offsets[text + 1]
    place = np.unique((least[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64))
    text = np.searchsorted(offsets, place, "right") - 1
    low, high = np.maximum(place - STARTS + 1, offsets[text]), np.minimum(place + LENGTH, offsets[text + 1])
    around = mix(hasher(low, high) + (place - low).astype(np.uint64))
    return text, place, hasher(place, place + GRAM), around


def _anchors(texts: pa.Array) -> pa.Array:
    texts = large_text(texts)
    counts, parts = [np.zeros(1, np.int64)], []
    for a, b in chunks(texts):
        data, offsets = flat_bytes(texts, a, b)
        text, place, gram, around = anchors(data, offsets)
        counts.append(np.bincount(text, minlength=b - a))
        parts.append((gram.view(np.int64), around.view(np.int64), (place - offsets[text]).astype(np.int32)))
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, t) for t in (np.int64, np.int64, np.int32)]
    values = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(ANCHOR_TYPE))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), values)


def _cut(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The bytes around each place, up to ``STARTS - 1`` before and ``LENGTH`` after it."""
    out = []
    for text, own in zip(texts, places):
        data = text.as_py().encode()
        out.append([data[max(0, p - STARTS + 1):p + LENGTH] for p in own.as_py()])
    return pa.array(out, pa.list_(pa.binary()))


def reach(data: list[bytes], place: np.ndarray, group: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats go to the left and right of each anchor; 0 and 0 where there is none.

    ``data`` holds the surroundings, ``place`` the anchor's place in the text. Only
    surroundings with the same number in ``group`` are compared, and of their
    ``STARTS`` stretches, from the left, those from ``first`` up to before ``last``.
    """
    missing = np.maximum(STARTS - 1 - place, 0)  # the text begins so many bytes later
    width = LENGTH + STARTS - 1
    rows = np.frombuffer(b"".join((bytes(m) + d).ljust(width, b"\0") for m, d in zip(missing.tolist(), data)), np.uint8)
    columns = np.ascontiguousarray(rows.reshape(-1, width).T)
    first = np.maximum(first, missing)
    last = np.minimum(last, missing + np.fromiter(map(len, data), np.int64, len(data)) - LENGTH + 1)

    power = np.full(width, BASE, np.uint64)
    np.multiply.accumulate(power, out=power)
    stretch = np.zeros(len(data), np.uint64)
    for k in range(LENGTH):
        stretch += columns[k] * power[k]
    group = mix(group)
    low, high = np.full(len(data), STARTS), np.full(len(data), -1)
    for k in range(STARTS):
        own = np.flatnonzero((first <= k) & (k < last))
        keys = mix(stretch[own]) ^ group[own]
        order = np.argsort(keys)
        equal = np.diff(keys[order]) == 0
        again = own[order[np.append(equal, False) | np.append(False, equal)]] if len(own) else own
        low[again] = np.minimum(low[again], k)
        high[again] = k
        if k < STARTS - 1:
            stretch += columns[k + LENGTH] * power[k + LENGTH] - columns[k] * power[k]
    found = high >= 0
    return np.where(found, STARTS - 1 - low, 0), np.where(found, GRAM + high, 0)


def _compare(table: pa.Table) -> pa.Table:
    """Reach of the repeats at anchors whose surroundings occur once, among all surroundings of the same anchor."""
    place, part, parts = (table[c].to_numpy().astype(np.int64) for c in ("place", "part", "parts"))
    group = table["gram"].to_numpy().view(np.uint64) + part.astype(np.uint64)
    left, right = reach(table["bytes"].to_pylist(), place, group, part * STARTS // parts, (part + 1) * STARTS // parts)
    found = (right > 0) & table["lone"].to_numpy()
    return pa.table({"text_hash": table["text_hash"].to_numpy()[found], "n_bytes": table["n_bytes"].to_numpy()[found],
                     "low": (place - left)[found].astype(np.int32), "high": (place + right)[found].astype(np.int32)})


CLEANED = "struct<text:string,n_removed:bigint,n_spans:bigint,kept_sha256:string>"


def without(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The bytes outside all spans, how many went, and in how many runs."""
    kept, end, runs = [], 0, 0
    for low, high in sorted(spans):
        if low > end or not runs:
            kept.append(data[end:low])
            runs += 1
        end = max(end, high)
    kept.append(data[end:])
    rest = b"".join(kept)
    return rest, len(data) - len(rest), runs


def _clean(with_text: bool):
    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans):
            rest, removed, runs = without((text.as_py() or "").encode(), [(s["low"], s["high"]) for s in own.as_py() or []])
            out.append({"text": rest.decode("utf-8", "replace") if with_text else None, "n_removed": removed,
                        "n_spans": runs, "kept_sha256": hashlib.sha256(rest).hexdigest()})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                        ("kept_sha256", pa.string())]))

    return F.arrow_udf(run, CLEANED)


def _identity(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("n_bytes")]


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans ``low, high`` that repeats cover in each text (``text_hash, n_bytes, text``); they may overlap."""
    identity = ["text_hash", "n_bytes"]
    long = texts.where(F.col("n_bytes") >= LENGTH)
    found = long.select(*identity, F.explode(F.arrow_udf(_anchors, ANCHORS)("text")).alias("x")).select(*identity, "x.*")
    twice = materialise(found.groupBy("gram").count().where("count > 1").select("gram"), "repeated_grams")
    # Joined on the inverted gram: the grouping can't take over the join's partitions, so a very common gram is split.
    inverted = twice.select(F.bitwise_not("gram").alias("inverted"))
    places = materialise(found.join(inverted, F.bitwise_not("gram") == F.col("inverted"), "left_semi")
                         .groupBy(*identity, "place", "gram", "around")
                         .agg(F.count(F.lit(1)).alias("copies")), "repeated_places")

    kinds = materialise(places.groupBy("gram", "around").agg(
        F.sum("copies").alias("n"), F.min(F.struct(*identity, "place")).alias("first")), "repeated_surroundings")
    equal = places.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"], "left_semi").select(
        *identity, F.greatest(F.lit(0), F.col("place") - (STARTS - 1)).alias("low"),
        F.least("n_bytes", F.col("place") + LENGTH).alias("high"))

    mixed = materialise(kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
                        .where("kinds > 1 AND least = 1")
                        .select("gram", F.least(F.ceil(F.col("kinds") / PART), F.lit(STARTS)).cast("int").alias("parts")), "repeated_mixed")
    open_ = materialise(kinds.join(mixed, "gram").select("first.*", "gram", "parts", (F.col("n") == 1).alias("lone")),
                        "repeated_open")
    calls = open_.agg(F.sum("parts")).first()[0] or 0
    per_text = open_.groupBy(*identity).agg(F.collect_list(F.struct("place", "gram", "parts", "lone")).alias("own"))
    cut = F.arrow_udf(_cut, "array<binary>")
    once = long.join(per_text, identity).select(*identity, "own", cut("text", F.col("own.place")).alias("bytes"))
    around = once.select(*identity, F.explode(F.arrays_zip("own", "bytes")).alias("x")).select(
        *identity, "x.own.*", "x.bytes")
    cells = around.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    partly = cells.groupBy(F.pmod(F.xxhash64("gram", "part"), F.lit(1 + calls // CALL)).alias("call")).applyInArrow(
        _compare, "text_hash bigint, n_bytes int, low int, high int")
    return equal.unionByName(partly).distinct()


def remove_repeats(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """``doc_id, n_bytes, text, n_removed, n_spans, kept_sha256`` of each document without its repeated strings.

    ``text`` is what is left (NULL unless ``with_text``); characters cut in half become U+FFFD there.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(text.alias("text")).select(*_identity(F.col("text")), "text")
    identity = ["text_hash", "n_bytes"]
    spans = repeated_spans(texts).groupBy(*identity).agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    whole = documents.select("doc_id", text.alias("text")).select("doc_id", *_identity(F.col("text")), "text")
    return whole.join(spans, identity, "left").select(
        "doc_id", F.col("n_bytes").cast("long"), _clean(with_text)("text", "spans").alias("x")).select("doc_id", "n_bytes", "x.*")
