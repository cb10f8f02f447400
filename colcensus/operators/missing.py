"""Missing-handle filters and counts.

A handle is missing when it is NULL or contains the marker ``-1`` (the device
job's substring test, so ``h-10`` counts as missing); ``match="equals"`` narrows
the test to the marker itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colcensus.functions.fields import MISSING_MARKER, is_missing


def filter_missing(df: DataFrame, col: str = "handle", sentinel: str = MISSING_MARKER,
                   match: str = "contains") -> DataFrame:
    """Rows whose ``col`` is missing, every column unchanged."""
    return df.where(is_missing(col, sentinel, match))


def filter_present(df: DataFrame, col: str = "handle", sentinel: str = MISSING_MARKER,
                   match: str = "contains") -> DataFrame:
    """Rows whose ``col`` is present; together with :func:`filter_missing` a partition."""
    return df.where(~is_missing(col, sentinel, match))


def present_count(col="handle", sentinel: str = MISSING_MARKER, match: str = "contains"):
    """Aggregate: rows with a present value (a row count, not a distinct count)."""
    return F.count_if(~is_missing(col, sentinel, match))


def missing_count(col="handle", sentinel: str = MISSING_MARKER, match: str = "contains"):
    """Aggregate: rows with a missing value."""
    return F.count_if(is_missing(col, sentinel, match))


def floored_percentage(part, whole):
    """``floor(part * 100 / whole)`` as a double, NULL when ``whole`` is 0.

    The device job divided integers before converting, so 2 of 3 gives 66.0.
    """
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.when(whole != 0, F.floor(part * 100 / whole).cast("double"))


def missing_stats(df: DataFrame, col: str = "handle", by=()) -> DataFrame:
    """``*by, total_records, n_present, n_missing, pct_missing`` (floored)."""
    agg = (df.groupBy(*by) if by else df).agg(
        F.count(F.lit(1)).alias("total_records"),
        present_count(col).alias("n_present"),
        missing_count(col).alias("n_missing"),
    )
    return agg.withColumn("pct_missing", floored_percentage("n_missing", "total_records"))
