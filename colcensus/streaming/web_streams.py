"""Per-minute route counts from the access-log stream with a lateness bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colcensus.functions.fields import seconds_between
from colcensus.functions.urls import route_of
from colcensus.sinks.keyed_store import KeyedStore, batch_generation
from colcensus.streaming.runner import keyed_sink, parquet_stream, run_until_caught_up

LATENESS = "10 minutes"
LATENESS_SECONDS = 600


def _counted(requests: DataFrame) -> DataFrame:
    """On-time rows with their route and an event time watermarks can use (``TIMESTAMP``)."""
    on_time = seconds_between("received_at", "logged_at") <= LATENESS_SECONDS
    return requests.where(on_time).withColumn("route", route_of("path")) \
        .withColumn("event_time", F.col("received_at").cast("timestamp"))


def _window_counts(requests: DataFrame) -> DataFrame:
    counts = requests.groupBy(F.window("event_time", "1 minute"), "method", "route").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status_code") >= 500).alias("n_error"))
    return counts.select(F.col("window.start").alias("window_start"), "method", "route", "n", "n_error")


def stream_route_counts(spark: SparkSession, requests_source: str, out_dir: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Requests per route in one-minute windows of ``received_at``.

    Rows logged more than ten minutes after they were received are dropped.
    The watermark trails the latest ``received_at`` by the same ten minutes, so
    a window is written once - in append mode, when no counted row can reach it
    any more. When the available input is exhausted, the windows the watermark
    has not closed yet are finished from the same source and written too.
    """
    stream = _counted(parquet_stream(spark, requests_source, max_files_per_trigger))
    windows = _window_counts(stream.withWatermark("event_time", LATENESS))
    store = KeyedStore(spark, f"{out_dir}/windows", ["window_start", "method", "route"])
    query = run_until_caught_up(windows, keyed_sink(store), f"{out_dir}/checkpoint",
                                output_mode="append")
    progress = query.lastProgress
    if progress is not None:
        watermark = progress.get("eventTime", {}).get("watermark", "1970-01-01T00:00:00.000Z")
        limit = F.to_timestamp(F.lit(watermark))
        recent = _counted(spark.read.parquet(requests_source)).where(
            F.col("event_time") > limit - F.expr("INTERVAL 1 MINUTE"))
        open_windows = _window_counts(recent).where(
            F.col("window_start") + F.expr("INTERVAL 1 MINUTE") > limit)
        store.write(open_windows, generation=batch_generation(progress["batchId"], "z"))
    return store.read_all().withColumn("window_start", F.col("window_start").cast("timestamp_ntz"))
