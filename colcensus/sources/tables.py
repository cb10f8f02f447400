"""Access to the service's tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SERVICE_TABLES = (
    "uploads",
    "upload_lines",
    "device_rows",
    "record_writes",
    "task_events",
    "web_requests",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
