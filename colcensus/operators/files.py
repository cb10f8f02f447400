"""Whole-file reports: profile a delimited file and the device report of a devices file.

These work on files (or folders of files) read as one data set: the header is
the first line of the first file by name, and every file's lines are pooled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colcensus.functions.fields import field, is_missing, split_fields, strip_trailing_cr
from colcensus.operators.missing import floored_percentage
from colcensus.operators.profiling import distinct_with_null
from colcensus.sources.files import read_header, read_lines


def profile_file(spark: SparkSession, path, sep: str = ",", include_header: bool = False,
                 on_ragged: str = "error") -> DataFrame:
    """Row count and exact distinct values per header column of a delimited file.

    Columns ``pos, column_name, n_distinct, total_records``. Lines equal to the
    header are not data unless ``include_header``. With ``on_ragged="error"`` a
    line shorter than the header (a blank line in a multi-column file included)
    fails the job; with ``"null"`` missing fields count as NULL, one more
    distinct value. Fields past the header are ignored. Only the header line is
    brought to the driver; empty input raises.
    """
    names = [r["name"] for r in read_header(spark, path, sep).orderBy("pos").collect()]
    if not names:
        raise ValueError(f"no header: {path!r} holds no lines")
    width = len(names)
    lines = read_lines(spark, path).select(strip_trailing_cr("value").alias("value"))
    if not include_header:
        lines = lines.where(F.col("value") != F.lit(sep.join(names)))
    f = split_fields("value", sep)
    if on_ragged == "error":
        lines = lines.where(F.assert_true(
            F.size(f) >= width, F.concat(F.lit("short line: "), F.col("value"))).isNull())
        cells = F.slice(f, 1, width)
    elif on_ragged == "null":
        cells = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.get(f, i))
    else:
        raise ValueError("on_ragged must be 'error' or 'null'")
    # Every counted line has all ``width`` cells, so each position's count is the row count.
    counts = lines.select(F.posexplode(cells).alias("pos", "v")).groupBy("pos").agg(
        (F.count_distinct("v") + F.coalesce(F.max(F.col("v").isNull().cast("long")), F.lit(0)))
        .alias("n_distinct"), F.count(F.lit(1)).alias("total_records"))
    header = spark.createDataFrame(list(enumerate(names)), "pos int, column_name string")
    return header.join(counts, "pos", "left").select(
        "pos", "column_name",
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        F.coalesce("total_records", F.lit(0)).cast("long").alias("total_records"))


def device_statistics(devices: DataFrame, include_missing: bool = False,
                      match: str = "contains") -> DataFrame:
    """The six-number device report over any table whose first five columns are the device fields.

    ``num_uniq_handles`` counts rows whose handle is present (a row count, as
    published). NULL counts as one distinct value. With ``include_missing`` the missing-handle count and the floored
    missing percentage are added.
    """
    c = devices.columns[:5]
    handle = F.col(c[0])
    aggs = [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(~is_missing(handle, match=match)).alias("num_uniq_handles"),
        distinct_with_null(c[1]).alias("num_unique_deviceid"),
        distinct_with_null(c[2]).alias("num_unique_devicetypes"),
        distinct_with_null(c[3]).alias("num_unique_deviceos"),
        distinct_with_null(c[4]).alias("num_unique_dev_country"),
    ]
    if include_missing:
        aggs.append(F.count_if(is_missing(handle, match=match)).alias("num_missing_handles"))
    out = devices.agg(*aggs)
    if include_missing:
        out = out.withColumn("pct_missing", floored_percentage("num_missing_handles", "total_records"))
    return out


def device_statistics_of_lines(lines: DataFrame, col: str = "value", sep: str = ",") -> DataFrame:
    """:func:`device_statistics` over raw comma-split lines (fields by position, no quoting)."""
    f = split_fields(col, sep)
    return device_statistics(lines.select(*[field(f, i).alias(f"f{i}") for i in range(5)]))
