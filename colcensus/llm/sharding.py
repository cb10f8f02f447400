"""Shards of near-equal size, by way of a fixed number of virtual slots.

Every record is hashed into one of a few thousand slots, for good. A small map
says which shard each slot belongs to. It is made from the bytes in each slot:
the largest slots are dealt first, each to the shard that has the least so far.
When shards are added or removed, or sizes drift, :func:`rebalance` edits the
map so that few slots move. Maps are stored by version, so that a reader can
tell which one placed the records it sees.

The map has one row for each slot, whatever the number of records; only the map
passes through the calling process. Records with a NULL id are dealt by their
content. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
MAP_SCHEMA = "virtual_slot int, shard int, bytes long, records long, first_place long"


def with_slots(records: DataFrame, *key: str, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, the record's slot for good."""
    return records.withColumn("virtual_slot", F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int"))


def slot_sizes(slotted: DataFrame, size: str = "size") -> list[tuple[int, int, int]]:
    """``(slot, bytes, records)`` of every slot in use."""
    found = slotted.groupBy("virtual_slot").agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("records"))
    return [(r.virtual_slot, r.bytes or 0, r.records) for r in found.collect()]  # at most one row for each slot


def assign(sizes: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """The shard of each slot: largest slots first, each to the smallest shard."""
    return rebalance({}, sizes, shards)


def rebalance(placed: dict[int, int], sizes: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """Edit a map for new sizes or another number of shards.

    Slots stay where they are as long as their shard isn't above the mean; the
    rest, and slots of shards that are gone, are dealt anew.
    """
    mean = sum(b for _, b, _ in sizes) / shards
    held, result, loose = [0] * shards, {}, []
    for slot, size, _ in sorted(sizes, key=lambda x: (-x[1], x[0])):
        shard = placed.get(slot, shards)
        if shard < shards and held[shard] + size <= mean:
            held[shard] += size
            result[slot] = shard
        else:
            loose.append((slot, size))
    heap = [(b, shard) for shard, b in enumerate(held)]
    heapq.heapify(heap)
    for slot, size in loose:
        b, shard = heapq.heappop(heap)
        result[slot] = shard
        heapq.heappush(heap, (b + size, shard))
    return result


def save_map(spark: SparkSession, path: str, version: int, sizes: list[tuple[int, int, int]],
             placed: dict[int, int]) -> None:
    """Store one version of the map, with the place in its shard at which each slot's records begin."""
    taken, rows = {}, []
    for slot, size, records in sorted(sizes):
        shard = placed[slot]
        rows.append((slot, shard, size, records, taken.get(shard, 0)))
        taken[shard] = taken.get(shard, 0) + records
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def place(slotted: DataFrame, slot_map: DataFrame, *order: str) -> DataFrame:
    """Add each record's ``shard`` and its ``slot``, a place in the shard counted from 0 without gaps."""
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    small = F.broadcast(slot_map.select("virtual_slot", "shard", "first_place"))  # one row for each slot
    return (slotted.withColumn("_within", within).join(small, "virtual_slot")
            .withColumn("slot", F.col("first_place") + F.col("_within") - 1).drop("_within", "first_place"))
