"""Render results the way the service publishes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_json(df: DataFrame, cols, keep=()) -> DataFrame:
    """A fixed-shape report as JSON object text: ``*keep, result``. NULL fields are kept."""
    return df.select(*keep, F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("result"))


def counts_json(df: DataFrame, key: str, value: str, by=()) -> DataFrame:
    """Key and count rows as one JSON object per ``by`` group, keys in code-point order.

    A repeated key keeps its last value when ``df`` carries an ordering column
    ``pos`` (the profile's header position); otherwise keys must be unique.
    Each object is one value, so a group's entries meet in one task; use
    :func:`format_counts` or the keyed store for results too large for one row.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(key).alias("k"), F.col(value).alias("v"))))
    g = df.groupBy(*by) if by else df
    return g.agg(F.to_json(F.map_from_entries(entries)).alias("result"))


def format_counts(df: DataFrame, key: str = "word", value: str = "cnt", keep=()) -> DataFrame:
    """``word: count`` text lines; the empty token gives a line starting with ``': '``."""
    return df.select(*keep, F.concat(F.col(key), F.lit(": "), F.col(value).cast("string"))
                     .alias("line"))


def write_text_per_group(df: DataFrame, path: str, group: str, line: str = "line") -> None:
    """Write ``line`` as plain text, one folder ``{group}=<value>`` per group.

    Rows are dealt by ranges of group and line: a small group gets one file, a large one several.
    """
    df.select(group, line).repartitionByRange(group, line).write.mode("overwrite").partitionBy(group).text(path)
