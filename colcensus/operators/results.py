"""Published result JSON turned back into rows."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from colcensus.functions.udf_support import ship_by_value

ship_by_value(__name__)

ENTRY = StructType([StructField("key", StringType()), StructField("value", LongType())])
_INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _entries(text):
    if text is None or text == "":
        return None
    try:
        pairs = json.loads(text, object_pairs_hook=list)
    except (ValueError, RecursionError):  # no JSON, or nested too deeply for a result
        return None
    if not isinstance(pairs, list) or (pairs and not isinstance(pairs[0], tuple)):
        return None
    last = {}
    for k, v in pairs:
        if isinstance(v, bool) or not isinstance(v, int) or not _INT64[0] <= v <= _INT64[1]:
            return None
        last[k] = v
    return [{"key": k, "value": v} for k, v in last.items()]


@F.pandas_udf(ArrayType(ENTRY))
def json_int_entries(texts: pd.Series) -> pd.Series:
    """Entries of a JSON object whose values are all integers; NULL for anything else.

    A repeated key keeps its last value. Used per document, on Arrow batches.
    """
    return texts.map(_entries)


def result_json_entries(documents: DataFrame) -> DataFrame:
    """One ``(job_id, key, value)`` row per entry of each job's integer-valued result."""
    docs = documents.where(F.col("result").isNotNull() & (F.col("result") != ""))
    return docs.select("job_id", F.explode(json_int_entries("result")).alias("e")).select(
        "job_id", "e.key", "e.value")
