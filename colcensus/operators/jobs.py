"""Job tracking over the job-record writes and the task-queue event log.

The job-record store received a pending document, then partial updates; each
write carries the document version. :func:`latest_state` folds the writes into
the current document with per-field "last supplied value wins" semantics using
``max_by`` - a partial aggregate, independent of arrival order. Task states are
derived from the queue's events the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colcensus.functions.fields import hour_of, seconds_between

RECORD_FIELDS = ("current", "total", "status", "start_time", "result")

# Queue event types in the order that breaks ties between events with equal
# timestamps (a later type wins), with the state each one leads to.
EVENT_STATES = (
    ("task-sent", "PENDING"),
    ("task-received", "RECEIVED"),
    ("task-started", "STARTED"),
    ("task-retried", "RETRY"),
    ("task-succeeded", "SUCCESS"),
    ("task-failed", "FAILURE"),
    ("task-revoked", "REVOKED"),
)
FINAL_EVENTS = ("task-succeeded", "task-failed", "task-revoked")
FINISHED_STATUSES = ("Finished", "Spark job finished...", "Failed")
OPEN_STATES = ("PENDING", "RECEIVED", "STARTED", "RETRY")
#: Parts that the polls of one job are dealt to.
POLL_PARTS = 16

# Record statuses worded differently by the two job kinds, mapped to one scale.
STATUS_PHASES = (
    ("Spark job pending", "pending"),
    ("Started", "started"),
    ("Spark job started...", "started"),
    ("Finished", "finished"),
    ("Spark job finished...", "finished"),
    ("Failed", "failed"),
)


def latest_state(updates: DataFrame, key: str = "job_id", order: str = "version",
                 fields=RECORD_FIELDS, from_last=("index_name", "doc_type", "written_at")) -> DataFrame:
    """Fold partial updates into one row per key.

    Each of ``fields`` keeps the value of the highest-``order`` update that
    supplied it (NULL means "not supplied"; ``''`` is a value). ``from_last``
    columns and ``order`` itself come from the highest-``order`` update.
    """
    aggs = [F.max(order).alias(order)]
    aggs += [F.max_by(c, order).alias(c) for c in from_last]
    aggs += [F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in fields]
    return updates.groupBy(key).agg(*aggs).select(key, *from_last[:2], order, *from_last[2:], *fields)


def job_documents(record_writes: DataFrame) -> DataFrame:
    """Current document per job: ``job_id, index_name, doc_type, version, written_at, current, total, status, start_time, result``."""
    return latest_state(record_writes)


def _event_rank() -> F.Column:
    expr = None
    for i, (etype, _) in enumerate(EVENT_STATES):
        expr = (F.when(F.col("event_type") == etype, F.lit(i)) if expr is None
                else expr.when(F.col("event_type") == etype, F.lit(i)))
    return expr


def _event_state(col="event_type") -> F.Column:
    expr = None
    for etype, state in EVENT_STATES:
        cond = F.col(col) == etype
        expr = F.when(cond, F.lit(state)) if expr is None else expr.when(cond, F.lit(state))
    return expr


def _deciding_event():
    """Aggregate: the event with the greatest ``ts`` (ties by event type order) as a struct."""
    return F.max_by(F.struct("task_name", "event_type", "ts", "exception", "result"),
                    F.struct("ts", _event_rank().alias("rank")))


def task_run_state(task_events: DataFrame) -> DataFrame:
    """Current queue state per task: ``task_id, task_name, state, info, state_at``.

    The deciding event has the greatest ``ts``; equal timestamps are broken by
    event type order. ``info`` is the error for FAILURE and RETRY, the return
    text for SUCCESS, else NULL. Repeated deliveries change nothing.
    """
    best = task_events.groupBy("task_id").agg(_deciding_event().alias("e"))
    state = _event_state("e.event_type")
    return best.select("task_id", F.col("e.task_name").alias("task_name"), state.alias("state"),
                       _event_info(state).alias("info"), F.col("e.ts").alias("state_at"))


def _event_info(state: F.Column) -> F.Column:
    return (F.when(state.isin("FAILURE", "RETRY"), F.col("e.exception"))
            .when(state == "SUCCESS", F.col("e.result")))


def status_report(documents: DataFrame, states: DataFrame) -> DataFrame:
    """The status answer per job: record merged with queue state, keeping ids of either side.

    No events means state PENDING. On FAILURE the report is progress 1 of 1 with
    the error text as status and nothing from the record.
    """
    d = documents.select("job_id", *RECORD_FIELDS)
    s = states.select(F.col("task_id").alias("job_id"), "state", "info")
    return d.join(s, "job_id", "full").select("job_id", *_status_answer(RECORD_FIELDS))


def _status_answer(fields) -> list:
    """What a client is told, from a record's ``fields`` and the queue's ``state`` and ``info``."""
    failed = F.col("state") == "FAILURE"
    on_failure = {"current": F.lit(1), "total": F.lit(1), "status": F.col("info")}
    types = {"current": "int", "total": "int"}
    told = [F.when(failed, on_failure.get(f)).otherwise(F.col(f)) for f in fields]
    return [F.coalesce("state", F.lit("PENDING")).alias("state"),
            *((t.cast(types[f]) if f in types else t).alias(f) for f, t in zip(fields, told))]


def status_history(record_writes: DataFrame, task_events: DataFrame) -> DataFrame:
    """Every change of a job's status answer: ``job_id, since, until, state, current, total, status``.

    ``until`` is the time of the next change, NULL for the last one. A record is
    folded by version from the writes made by then, and the queue state is that
    of the deciding event by then, whenever either arrived in its log.
    """
    by_then = Window.partitionBy("job_id").orderBy("at")  # of one job; writes at the same time count together
    fields = ("current", "total", "status")
    records = record_writes.withColumn("at", F.col("written_at")).select(
        "job_id", "at", F.struct(*(F.max_by(f, F.when(F.col(f).isNotNull(), F.col("version"))).over(by_then).alias(f)
                                   for f in fields)).alias("record"))
    events = task_events.groupBy(F.col("task_id").alias("job_id"), F.col("ts").alias("at")).agg(_deciding_event().alias("e")).select(
        "job_id", "at", F.struct(_event_state("e.event_type").alias("state"), _event_info(_event_state("e.event_type")).alias("info")).alias("run"))
    changes = records.unionByName(events, allowMissingColumns=True).groupBy("job_id", "at").agg(
        F.max("record").alias("record"), F.max("run").alias("run"))
    known = changes.select(
        "job_id", F.col("at").alias("since"), F.lead("at").over(by_then).alias("until"),
        F.last("record", ignorenulls=True).over(by_then).alias("record"), F.last("run", ignorenulls=True).over(by_then).alias("run"))
    return known.select("job_id", "since", "until", "record.*", "run.*").select("job_id", "since", "until", *_status_answer(fields))


def replay_status_polls(polls: DataFrame, history: DataFrame) -> DataFrame:
    """The answer that each poll (``request_id, job_id, received_at``) should have got, from :func:`status_history`.

    The polls of a job are dealt to ``POLL_PARTS`` parts and its few changes are
    repeated for each, so that a job that is polled very often fills many tasks.
    """
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(POLL_PARTS - 1).cast("long")))
    changes = history.withColumn("_part", parts).withColumnRenamed("job_id", "_id")
    dealt = polls.withColumn("_part", F.pmod(F.xxhash64("request_id"), F.lit(POLL_PARTS))).alias("p")
    at = F.col("received_at")
    found = dealt.join(changes.alias("c"), (F.col("job_id") == F.col("_id")) & (F.col("p._part") == F.col("c._part"))
                       & (F.col("since") <= at) & (F.col("until").isNull() | (at < F.col("until"))), "left")
    return found.select("request_id", "job_id", at.alias("polled_at"), F.coalesce("state", F.lit("PENDING")).alias("state"),
                        "current", "total", "status")


def unfinished_jobs(job_inputs: DataFrame, documents: DataFrame) -> DataFrame:
    """Submitted statistics and word-count jobs whose record shows no end.

    Columns ``job_id, kind`` (``statistics`` or ``wordcount``), ``upload_id,
    submitted_at``, and ``version`` of the record, NULL where there is none.
    """
    kind = F.when(F.col("task_name") == "tasks.spark_data_statistics", "statistics").when(
        F.col("task_name") == "tasks.spark_wordcount_task", "wordcount")
    submitted = job_inputs.select("job_id", kind.alias("kind"), "upload_id", "submitted_at").where(F.col("kind").isNotNull())
    return submitted.join(documents.select("job_id", "version", "status"), "job_id", "left").where(
        F.col("status").isNull() | ~F.col("status").isin(*FINISHED_STATUSES)).drop("status")


def _final_outcome(task_events: DataFrame) -> DataFrame:
    """Per task: first final event time and its outcome (ties: later final type wins)."""
    fin = task_events.where(F.col("event_type").isin(*FINAL_EVENTS))
    rank = F.when(F.col("event_type") == "task-succeeded", 0).when(
        F.col("event_type") == "task-failed", 1).otherwise(2)
    return fin.groupBy("task_id").agg(
        F.min("ts").alias("finished_at"),
        F.min_by(F.regexp_replace("event_type", "^task-", ""), F.struct(F.col("ts"), -rank))
        .alias("outcome"))


def job_durations(task_events: DataFrame) -> DataFrame:
    """Per task: sent, started and finished times, outcome, queue wait and run time."""
    # One aggregate per task: final events are picked out by condition, since
    # min and min_by skip rows whose value or ordering is NULL.
    final = F.col("event_type").isin(*FINAL_EVENTS)
    rank = F.when(F.col("event_type") == "task-succeeded", 0).when(
        F.col("event_type") == "task-failed", 1).otherwise(2)
    j = task_events.groupBy("task_id").agg(
        F.min("task_name").alias("task_name"),
        F.min(F.when(F.col("event_type") == "task-sent", F.col("ts"))).alias("sent_at"),
        F.min(F.when(F.col("event_type") == "task-started", F.col("ts"))).alias("started_at"),
        F.min(F.when(final, F.col("ts"))).alias("finished_at"),
        F.min_by(F.regexp_replace("event_type", "^task-", ""),
                 F.when(final, F.struct(F.col("ts"), -rank))).alias("outcome"),
    )
    return j.select(
        "task_id", "task_name", "sent_at", "started_at", "finished_at", "outcome",
        seconds_between("sent_at", "started_at").alias("wait_s"),
        seconds_between("started_at", "finished_at").alias("run_s"))


def job_failure_rates(task_events: DataFrame) -> DataFrame:
    """Daily task outcomes per task name.

    A task's day is that of its first task-sent event (else of its first event)
    and its outcome is its current state as in :func:`task_run_state`; both come
    from one aggregate per task.
    """
    j = task_events.groupBy("task_id").agg(
        _deciding_event().alias("e"),
        F.coalesce(F.min(F.when(F.col("event_type") == "task-sent", F.col("ts"))),
                   F.min("ts")).alias("t0"),
    ).select(F.col("e.task_name").alias("task_name"), _event_state("e.event_type").alias("state"), "t0")
    s = F.col("state")
    agg = j.groupBy(F.to_date("t0").alias("day"), "task_name").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.count_if(s == "SUCCESS").alias("n_success"),
        F.count_if(s == "FAILURE").alias("n_failure"),
        F.count_if(s == "REVOKED").alias("n_revoked"),
    )
    return agg.withColumn(
        "n_unfinished", F.col("n_tasks") - F.col("n_success") - F.col("n_failure") - F.col("n_revoked")
    ).withColumn("failure_rate", F.col("n_failure") / F.col("n_tasks"))


def stuck_jobs(documents: DataFrame, states: DataFrame, task_events: DataFrame,
               idle_seconds: int = 3600) -> DataFrame:
    """Open jobs without a final record, idle for over ``idle_seconds`` at the end of the log."""
    # Evaluated once as a scalar subquery and inlined as a constant.
    as_of = task_events.agg(F.max("collected_at")).scalar()
    d = documents.select("job_id", "status", "written_at")
    s = states.select(F.col("task_id").alias("job_id"), "state", "state_at")
    j = d.join(s, "job_id", "full").withColumn("state", F.coalesce("state", F.lit("PENDING")))
    j = j.withColumn("as_of", as_of)
    last = F.greatest("state_at", "written_at")
    j = j.withColumn("last_activity", last).withColumn(
        "idle_s", seconds_between("last_activity", "as_of"))
    open_status = F.col("status").isNull() | ~F.col("status").isin(*FINISHED_STATUSES)
    return j.where(F.col("state").isin(*OPEN_STATES) & open_status & (F.col("idle_s") > idle_seconds)) \
        .select("job_id", "state", "status", "last_activity", "idle_s")


def worker_load(task_events: DataFrame) -> DataFrame:
    """Hourly started, succeeded and failed events and run seconds per worker host."""
    ev = task_events.distinct().where(
        F.col("event_type").isin("task-started", "task-succeeded", "task-failed"))
    t = F.col("event_type")
    return ev.groupBy("hostname", hour_of("ts")).agg(
        F.count_if(t == "task-started").alias("n_started"),
        F.count_if(t == "task-succeeded").alias("n_succeeded"),
        F.count_if(t == "task-failed").alias("n_failed"),
        F.coalesce(F.sum(F.when(t == "task-succeeded", F.col("runtime"))), F.lit(0.0))
        .alias("runtime_s"),
    )


def task_retry_counts(task_events: DataFrame) -> DataFrame:
    """Retried tasks: distinct retry events, highest retry count, errors and final state.

    The final state is the current state of :func:`task_run_state`, taken in the
    same per-task aggregate (repeated events do not change the deciding event).
    """
    ev = task_events.distinct()
    retried = F.col("event_type") == "task-retried"
    agg = ev.groupBy("task_id").agg(
        F.count_if(retried).alias("n_retries"),
        F.max("retries").alias("max_retries"),
        F.sort_array(F.collect_set(F.when(retried, F.col("exception")))).alias("exceptions"),
        _deciding_event().alias("e"),
    ).where(F.col("n_retries") > 0)
    return agg.select("task_id", "n_retries", "max_retries", "exceptions",
                      _event_state("e.event_type").alias("final_state"))


def task_event_dedup(task_events: DataFrame) -> DataFrame:
    """Each delivered event once, with its earliest arrival and number of copies."""
    cols = [c for c in task_events.columns if c != "collected_at"]
    return task_events.groupBy(*cols).agg(
        F.min("collected_at").alias("collected_at"), F.count(F.lit(1)).alias("n_copies"))


def queue_wait_stats(durations: DataFrame) -> DataFrame:
    """Daily nearest-rank queue-wait percentiles per task name."""
    from colcensus.operators.profiling import exact_percentiles

    waits = durations.where(F.col("sent_at").isNotNull() & F.col("wait_s").isNotNull()).select(
        F.to_date("sent_at").alias("day"), "task_name", "wait_s")
    return exact_percentiles(waits, ["day", "task_name"], "wait_s", {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}) \
        .select("day", "task_name", "n", "p50_s", "p90_s", "p99_s", F.col("greatest").alias("max_s"))


def orphan_jobs(record_writes: DataFrame, task_events: DataFrame) -> DataFrame:
    """Ids found only among job records or only among queue events."""
    r = record_writes.groupBy(F.col("job_id").alias("id")).agg(F.count(F.lit(1)).alias("r_rows"))
    e = task_events.groupBy(F.col("task_id").alias("id")).agg(
        F.count(F.lit(1)).alias("e_rows"), F.min("task_name").alias("task_name"))
    j = r.join(e, "id", "full").where(F.col("r_rows").isNull() | F.col("e_rows").isNull())
    record_only = F.col("e_rows").isNull()
    return j.select(
        "id",
        F.when(record_only, "record_only").otherwise("events_only").alias("side"),
        F.when(~record_only, F.col("task_name")).alias("task_name"),
        F.coalesce("r_rows", "e_rows").alias("n_rows"))


def false_success_jobs(documents: DataFrame, states: DataFrame) -> DataFrame:
    """Tasks that succeeded while the job record says ``Failed``."""
    s = states.where(F.col("state") == "SUCCESS").select(
        F.col("task_id").alias("job_id"), "task_name", "state_at", F.col("info").alias("task_result"))
    d = documents.where(F.col("status") == "Failed").select("job_id", "status")
    return d.join(s, "job_id").select("job_id", "task_name", "status", "state_at", "task_result")


def job_phase_summary(documents: DataFrame) -> DataFrame:
    expr = None
    for status, phase in STATUS_PHASES:
        cond = F.col("status") == status
        expr = F.when(cond, phase) if expr is None else expr.when(cond, phase)
    phase = expr.otherwise("other")
    return documents.groupBy("index_name", phase.alias("phase")).agg(
        F.count(F.lit(1)).alias("n_jobs"), F.avg("current").alias("mean_current"))
