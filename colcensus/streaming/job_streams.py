"""Job records and queue state maintained from the record-write and task-event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colcensus.operators.jobs import RECORD_FIELDS, _event_rank, _event_state, latest_state
from colcensus.sinks.keyed_store import KeyedStore
from colcensus.streaming.runner import keyed_sink, parquet_stream, run_until_caught_up


def upsert_job_records(spark: SparkSession, writes_source: str, out_dir: str,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Merge record writes batch by batch into the job-record table keyed by job id.

    The state store keeps, per job, each field's value from its highest-version
    write that supplied it; every batch writes the changed jobs' rows into the
    keyed table. Late writes, repeats and replays change nothing they should not.
    Returns the table as it stands after the available input.
    """
    stream = parquet_stream(spark, writes_source, max_files_per_trigger)
    folded = latest_state(stream)
    store = KeyedStore(spark, f"{out_dir}/table", "job_id")
    run_until_caught_up(folded, keyed_sink(store), f"{out_dir}/checkpoint")
    return store.read_all()


def _task_state_columns(best: str = "e") -> list:
    state = _event_state(f"{best}.event_type")
    info = (F.when(state.isin("FAILURE", "RETRY"), F.col(f"{best}.exception"))
            .when(state == "SUCCESS", F.col(f"{best}.result")))
    return [F.col(f"{best}.task_name").alias("task_name"), state.alias("state"),
            info.alias("info"), F.col(f"{best}.ts").alias("state_at")]


def stream_task_state(spark: SparkSession, events_source: str, out_dir: str,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Current queue state per task from the event stream; late events never win by arrival."""
    ev = parquet_stream(spark, events_source, max_files_per_trigger)
    best = ev.groupBy("task_id").agg(F.max_by(
        F.struct("task_name", "event_type", "ts", "exception", "result"),
        F.struct("ts", _event_rank().alias("rank"))).alias("e"))
    states = best.select("task_id", *_task_state_columns())
    store = KeyedStore(spark, f"{out_dir}/states", "task_id")
    run_until_caught_up(states, keyed_sink(store), f"{out_dir}/checkpoint")
    return store.read_all()


def stream_job_status(spark: SparkSession, writes_source: str, events_source: str, out_dir: str,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """The status report kept current from both streams in one stateful query.

    Both streams are unioned into one keyed by job id: record writes feed the
    document fields (by version), task events the queue state (by timestamp and
    event order). Each batch re-renders only the jobs it touched.
    """
    w = parquet_stream(spark, writes_source, max_files_per_trigger)
    e = parquet_stream(spark, events_source, max_files_per_trigger)
    null = F.lit(None)
    rec = w.select(
        "job_id", F.col("version").alias("version"),
        *[F.col(c).alias(c) for c in RECORD_FIELDS],
        null.cast("struct<ts:timestamp_ntz,rank:int>").alias("ord"),
        null.cast("struct<task_name:string,event_type:string,ts:timestamp_ntz,"
                  "exception:string,result:string>").alias("e"))
    evt = e.select(
        F.col("task_id").alias("job_id"), null.cast("bigint").alias("version"),
        *[null.cast(w.schema[c].dataType).alias(c) for c in RECORD_FIELDS],
        F.struct("ts", _event_rank().alias("rank")).alias("ord"),
        F.struct("task_name", "event_type", "ts", "exception", "result").alias("e"))
    both = rec.unionByName(evt)
    agg = both.groupBy("job_id").agg(
        F.max("version").alias("version"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("version"))).alias(c) for c in RECORD_FIELDS],
        F.max_by("e", "ord").alias("e"))
    state = _event_state("e.event_type")
    failed = state == "FAILURE"
    info = F.col("e.exception")
    report = agg.select(
        "job_id",
        F.coalesce(state, F.lit("PENDING")).alias("state"),
        F.when(failed, F.lit(1)).otherwise(F.col("current")).cast("int").alias("current"),
        F.when(failed, F.lit(1)).otherwise(F.col("total")).cast("int").alias("total"),
        F.when(failed, info).otherwise(F.col("status")).alias("status"),
        F.when(failed, F.lit(None)).otherwise(F.col("start_time")).alias("start_time"),
        F.when(failed, F.lit(None)).otherwise(F.col("result")).alias("result"))
    store = KeyedStore(spark, f"{out_dir}/report", "job_id")
    run_until_caught_up(report, keyed_sink(store), f"{out_dir}/checkpoint")
    return store.read_all()
