"""Device-row streams: per-country counts and the hourly missing-handle rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colcensus.functions.fields import hour_of, is_missing
from colcensus.sinks.keyed_store import KeyedStore
from colcensus.streaming.runner import keyed_sink, parquet_stream, run_until_caught_up


def stream_device_country_counts(spark: SparkSession, rows_source: str, out_dir: str,
                                 max_files_per_trigger: int = 1) -> DataFrame:
    """Rows and distinct devices per country, exact, from the device-row stream.

    The state holds one count per (country, device id) pair - the distinct-device
    state, kept across restarts by the checkpoint; repeated rows only raise a
    pair's count. The per-country totals are summed from those pairs on read.
    """
    rows = parquet_stream(spark, rows_source, max_files_per_trigger)
    pairs = rows.groupBy("country", "device_id").agg(F.count(F.lit(1)).alias("cnt"))
    store = KeyedStore(spark, f"{out_dir}/pairs", ["country", "device_id"])
    run_until_caught_up(pairs, keyed_sink(store), f"{out_dir}/checkpoint")
    return store.read_all().groupBy("country").agg(
        F.sum("cnt").alias("n_rows"), F.count("device_id").alias("n_devices"))


def stream_missing_handle_rate(spark: SparkSession, rows_source: str, out_dir: str,
                               max_files_per_trigger: int = 1) -> DataFrame:
    """Hourly rows and rows missing a handle; late rows count in their own hour."""
    rows = parquet_stream(spark, rows_source, max_files_per_trigger)
    hourly = rows.groupBy(hour_of("ingested_at")).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(is_missing("handle")).alias("n_missing"))
    store = KeyedStore(spark, f"{out_dir}/hourly", "hour")
    run_until_caught_up(hourly, keyed_sink(store), f"{out_dir}/checkpoint")
    return store.read_all().withColumn(
        "pct_missing", F.col("n_missing") * F.lit(100.0) / F.col("total_records"))
