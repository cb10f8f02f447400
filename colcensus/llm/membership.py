"""A small filter that tells which rows can't be in a set of keys, to spare them a shuffle.

The filter is a Bloom filter of two bits a key in at most ``MOST_BITS`` bits, so it
may go to every task whatever the set's size is. A very large set fills it; then
more rows pass, which the join behind it drops. Results never depend on it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colcensus.functions.udf_support import ship_by_value

ship_by_value(__name__)

BITS_PER_KEY, LEAST_BITS, MOST_BITS = 16, 2 ** 10, 2 ** 26


def build(keys: DataFrame, key: str) -> Broadcast:
    """The filter of a column of 64-bit hashes; ``keys`` are read twice."""
    bits = LEAST_BITS
    while bits < min(MOST_BITS, BITS_PER_KEY * keys.count()):
        bits *= 2
    places = F.explode(F.array(F.col(key), F.shiftright(key, 32))).alias("place")
    place = F.col("place").bitwiseAND(F.lit(bits - 1))
    words = keys.select(places).groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(place & 63 AS int))")).alias("mask")).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[words["word"].to_numpy()] = words["mask"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table)


def may_hold(filter_: Broadcast, key: Column) -> Column:
    """False where the key surely isn't in the set."""

    def run(keys: pa.Array) -> pa.Array:
        table, keys = filter_.value, keys.to_numpy(zero_copy_only=False)
        last = len(table) * 64 - 1
        found = [table[(k & last) >> 6] >> (k & 63) & 1 for k in (keys, keys >> 32)]
        return pa.array((found[0] & found[1]).astype(bool))

    return F.arrow_udf(run, "boolean")(key)
