"""Bounded-error frequency summary for heavy hitters.

Each task keeps the exact counts of its own tokens and publishes only its
``capacity`` most frequent ones plus a threshold ``t``: the count of its
(capacity+1)-th token, an upper bound for every token it dropped. Summed over
tasks, a token's estimate is its published counts plus the thresholds of the
tasks that dropped it. Every estimate is at least the true count and at most
true count + sum(t) <= true count + N / (capacity + 1), where N is the number of
tokens. The summaries are merged with an ordinary grouped aggregate, so the
shuffle carries at most ``capacity`` rows per task.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colcensus.session import materialise
from colcensus.functions.udf_support import ship_by_value

ship_by_value(__name__)

SUMMARY_SCHEMA = "word string, cnt long, threshold long, is_threshold boolean"


def _local_summary(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = []
        for pdf in batches:
            pending.append(pdf["word"].value_counts(sort=False))
            if len(pending) >= 16:
                pending = [pd.concat(pending).groupby(level=0).sum()]
        if not pending:
            return
        s = pd.concat(pending).groupby(level=0).sum().astype("int64")
        s = s.sort_values(ascending=False, kind="stable")
        kept = s.iloc[:capacity]
        threshold = int(s.iloc[capacity]) if len(s) > capacity else 0
        yield pd.DataFrame({"word": kept.index.astype(object), "cnt": kept.values,
                            "threshold": threshold, "is_threshold": False})
        yield pd.DataFrame({"word": [None], "cnt": [0], "threshold": [threshold],
                            "is_threshold": [True]})
    return summarise


def heavy_hitters(words: DataFrame, k: int = 100, epsilon: float = 0.0001) -> DataFrame:
    """Top ``k`` tokens by estimated count with estimate error at most ``epsilon * N``.

    ``words`` has one row per token occurrence in column ``word``.
    Returns ``rank, word, cnt_estimate``.
    """
    capacity = int(1.0 / epsilon)
    # The summaries are small (at most ``capacity`` rows per task) and used twice.
    summaries = materialise(
        words.select("word").mapInPandas(_local_summary(capacity), SUMMARY_SCHEMA), "heavy_hitters")
    total_threshold = summaries.where("is_threshold").agg(
        F.coalesce(F.sum("threshold"), F.lit(0))).scalar()
    merged = summaries.where(~F.col("is_threshold")).groupBy("word").agg(
        F.sum("cnt").alias("published"), F.sum("threshold").alias("covered"))
    est = merged.select("word", (F.col("published") + total_threshold - F.col("covered"))
                        .cast("long").alias("cnt_estimate"))
    # A top-k report: each task keeps its local top k before the final merge.
    top = est.orderBy(F.col("cnt_estimate").desc(), F.col("word").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("cnt_estimate").desc(), F.col("word").asc())))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "word", "cnt_estimate")
