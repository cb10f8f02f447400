"""Generic table profiles: row counts, distinct values and missing-value statistics.

Distinct counts are exact. NULL counts as one value when present (as
``SELECT DISTINCT`` sees it); doubles compare by value, with every NaN one value
and ``0.0`` equal to ``-0.0`` (Spark normalises floating grouping keys).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from colcensus.session import materialise


def record_count(df: DataFrame) -> DataFrame:
    """One row: ``total_records``."""
    return df.agg(F.count(F.lit(1)).alias("total_records"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column (NULL kept as a value): ``value``."""
    return df.select(F.col(col).alias("value")).distinct()


def distinct_with_null(col: str) -> Column:
    """Aggregate: distinct values of ``col``, counting NULL once when present."""
    return F.count_distinct(col) + F.coalesce(F.max(F.col(col).isNull().cast("long")), F.lit(0))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """One row: ``n_distinct`` of one column, NULL counted as a value."""
    return df.agg(distinct_with_null(col).alias("n_distinct"))


def column_profile(df: DataFrame, cols=None, strategy: str = "union") -> DataFrame:
    """Row count and exact distinct count of every column: ``pos, column_name, n_distinct, total_records``.

    ``strategy="union"`` builds one small aggregate per column and unions them:
    on a columnar source each branch reads a single column, so the table is read
    once in total and every shuffle carries one narrow column.
    ``strategy="expand"`` computes all counts in one aggregate (Spark expands each
    row once per distinct aggregate), which suits sources that are costly to re-read.
    """
    cols = list(cols or df.columns)
    if strategy == "union":
        parts = [
            df.agg(distinct_with_null(c).alias("n_distinct"),
                   F.count(F.lit(1)).alias("total_records"))
            .select(F.lit(i).cast("int").alias("pos"), F.lit(c).alias("column_name"),
                    "n_distinct", "total_records")
            for i, c in enumerate(cols)
        ]
        return reduce(DataFrame.unionByName, parts)
    if strategy == "expand":
        row = df.agg(F.count(F.lit(1)).alias("total_records"),
                     *[distinct_with_null(c).alias(f"_d{i}") for i, c in enumerate(cols)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(i).cast("int").alias("pos"), F.lit(c).alias("column_name"),
                     F.col(f"_d{i}").alias("n_distinct")) for i, c in enumerate(cols)]))
        return row.select("total_records", stacked.alias("s")).select(
            "s.pos", "s.column_name", "s.n_distinct", "total_records")
    raise ValueError(f"unknown strategy {strategy!r}")


def _normalised_for_sketch(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (DoubleType, FloatType)):
        # Sketches hash bit patterns: fold -0.0 into 0.0 and every NaN into one NaN.
        return F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
    return c


def approx_column_profile(df: DataFrame, cols=None, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL values per column in one pass (HyperLogLog++)."""
    cols = list(cols or df.columns)
    row = df.agg(F.count(F.lit(1)).alias("total_records"),
                 *[F.approx_count_distinct(_normalised_for_sketch(df, c), rsd).alias(f"_d{i}")
                   for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).cast("int").alias("pos"), F.lit(c).alias("column_name"),
                 F.col(f"_d{i}").cast("long").alias("n_distinct_approx")) for i, c in enumerate(cols)]))
    return row.select("total_records", stacked.alias("s")).select(
        "s.pos", "s.column_name", "s.n_distinct_approx", "total_records")


def null_profile(df: DataFrame, cols=None) -> DataFrame:
    """Per column: NULLs, empty strings, NaNs, filled rows and percentage NULL, in one pass."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append((F.count_if(F.col(c) == "") if isinstance(dtype, StringType)
                     else F.lit(0).cast("long")).alias(f"_e{i}"))
        aggs.append((F.count_if(F.isnan(c)) if isinstance(dtype, (DoubleType, FloatType))
                     else F.lit(0).cast("long")).alias(f"_x{i}"))
    row = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).cast("int").alias("pos"), F.lit(c).alias("column_name"),
                 F.col(f"_n{i}").alias("n_null"), F.col(f"_e{i}").alias("n_empty"),
                 F.col(f"_x{i}").alias("n_nan")) for i, c in enumerate(cols)]))
    s = row.select("rows", stacked.alias("s"))
    return s.select(
        "s.pos", "s.column_name", "s.n_null", "s.n_empty", "s.n_nan",
        (F.col("rows") - F.col("s.n_null")).alias("n_filled"),
        (F.col("s.n_null") * F.lit(100.0) / F.col("rows")).alias("pct_null"))


def top_values(df: DataFrame, cols, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each column: ``column_name, rank, value, cnt``.

    Values are stacked into ``(column_name, value)`` pairs and counted; ranks are
    by count descending, then value ascending with NULL first. ``row_number <= k``
    lets Spark keep a local top ``k`` per task before the shuffle.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("p")).select("p.column_name", "p.value")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    order = Window.partitionBy("column_name").orderBy(
        F.col("cnt").desc(), F.col("value").asc_nulls_first())
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("column_name", F.col("rank").cast("int").alias("rank"), "value", "cnt")


def dedup_rows(df: DataFrame, count_col: str = "occurrences") -> DataFrame:
    """Distinct rows with how many copies each had (NULL equals NULL, NaN equals NaN)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def exact_percentiles(df: DataFrame, by: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Nearest-rank percentiles per group: the value at rank ``ceil(q * n)`` in ascending order.

    Returns ``*by, n, greatest`` and one column for each entry of ``quantiles``.
    Distinct values are counted first, and each belongs to a span of whole units.
    Running totals over the spans show which one holds a rank, and only that
    span's values are ranked: no task sorts or holds all values of a group.
    """
    span = F.floor(value).alias("span")
    counts = materialise(df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("c")).select("*", span), "value_counts")
    ordered = Window.partitionBy(*by).orderBy("span")
    spans = counts.groupBy(*by, "span").agg(F.sum("c").alias("c"), F.max(value).alias("top")).select(
        *by, "span", "c", F.sum("c").over(ordered).alias("upto"),
        F.sum("c").over(Window.partitionBy(*by)).alias("n"), F.max("top").over(Window.partitionBy(*by)).alias("greatest"))
    # The decimal keeps q * n exact, so that 0.9 of 10 is 9.
    ranks = F.array(*(F.struct(F.lit(name).alias("name"), F.ceil(F.lit(str(q)).cast("decimal(9,8)") * F.col("n"))
                               .cast("long").alias("rank")) for name, q in quantiles.items()))
    holds = F.filter(ranks, lambda r: (r["rank"] > F.col("upto") - F.col("c")) & (r["rank"] <= F.col("upto")))
    wanted = spans.select(*(F.col(b).alias(f"_{b}") for b in by), F.col("span").alias("_span"), "n", "greatest",
                          (F.col("upto") - F.col("c")).alias("before"), holds.alias("wanted")).where(F.size("wanted") > 0)
    same = F.col("span") == F.col("_span")
    for b in by:
        same = same & F.col(b).eqNullSafe(F.col(f"_{b}"))
    inside = counts.join(wanted, same).withColumn(
        "upto", F.col("before") + F.sum("c").over(Window.partitionBy(*by, "span").orderBy(value)))
    found = inside.select(*by, "n", "greatest", F.col(value).alias("value"), "upto", "c", F.explode("wanted").alias("w")).where(
        "w.rank > upto - c AND w.rank <= upto")
    return found.groupBy(*by).agg(
        F.max("n").alias("n"), F.max("greatest").alias("greatest"),
        *(F.max(F.when(F.col("w.name") == name, F.col("value"))).alias(name) for name in quantiles))
