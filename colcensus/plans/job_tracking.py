"""Jobs over the job-record writes and the task-queue event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colcensus.operators import jobs as J
from colcensus.operators.results import result_json_entries as _result_entries
from colcensus.operators.web import status_polls
from colcensus.plans.outputs import run_folder
from colcensus.plans.sql_common import DOCUMENTS, FINALS, ROUTED, TASK_STATES
from colcensus.session import materialise
from colcensus.sinks.keyed_store import KeyedStore
from colcensus.sources.tables import read_table


def _writes(spark, data_dir):
    return read_table(spark, data_dir, "record_writes")


def _events(spark, data_dir):
    return read_table(spark, data_dir, "task_events")


def job_latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's current document folded from its record writes by version."""
    return J.job_documents(_writes(spark, data_dir))


def task_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's current queue state, with its error or return text."""
    return J.task_run_state(_events(spark, data_dir))


def job_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status answer for every job: document merged with queue state."""
    return J.status_report(J.job_documents(_writes(spark, data_dir)),
                           J.task_run_state(_events(spark, data_dir)))


def replay_status_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every status poll should have been told at its moment, to judge what clients saw."""
    polls = status_polls(read_table(spark, data_dir, "web_requests")).select("request_id", "job_id", "received_at")
    history = materialise(J.status_history(_writes(spark, data_dir), _events(spark, data_dir)), "status_history")
    return J.replay_status_polls(polls, history)


def job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task: sent, started and finished times, outcome, queue wait and run time."""
    return J.job_durations(_events(spark, data_dir))


def job_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily task outcomes per task name, with the failure rate."""
    return J.job_failure_rates(_events(spark, data_dir))


def stuck_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open jobs without a final record, idle for over an hour at the end of the log."""
    ev = _events(spark, data_dir)
    return J.stuck_jobs(J.job_documents(_writes(spark, data_dir)), J.task_run_state(ev), ev)


def worker_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly started, succeeded and failed events and run seconds per worker host."""
    return J.worker_load(_events(spark, data_dir))


def task_retry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retried tasks: retries, highest retry count, errors and final state."""
    return J.task_retry_counts(_events(spark, data_dir))


def task_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each queue event once, with its earliest arrival and number of copies."""
    return J.task_event_dedup(_events(spark, data_dir))


def queue_wait_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily nearest-rank queue-wait percentiles per task name."""
    return J.queue_wait_stats(J.job_durations(_events(spark, data_dir)))


def orphan_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids seen only among job records or only among queue events."""
    return J.orphan_jobs(_writes(spark, data_dir), _events(spark, data_dir))


def false_success_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks the queue reports as succeeded while the job record says ``Failed``."""
    return J.false_success_jobs(J.job_documents(_writes(spark, data_dir)),
                                J.task_run_state(_events(spark, data_dir)))


def job_phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per record collection and life-cycle phase, statuses mapped to one scale."""
    return J.job_phase_summary(J.job_documents(_writes(spark, data_dir)))


def result_json_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job's published result JSON as key and integer value rows."""
    return _result_entries(J.job_documents(_writes(spark, data_dir)))


def store_job_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest result per job written to the keyed result store and read back.

    A result is the highest-version write that supplied one (``''`` included).
    """
    writes = _writes(spark, data_dir).where(F.col("result").isNotNull())
    latest = writes.groupBy("job_id").agg(F.max_by("result", "version").alias("result"))
    store = KeyedStore(spark, f"{run_folder(spark, 'store_job_results')}/results", "job_id")
    store.write(latest)
    return store.read_all().select("job_id", "result")


# ---- reference SQL (DuckDB) stating each job's result --------------------

JOB_LATEST_RECORD_SQL = f"""WITH {DOCUMENTS}
SELECT job_id, index_name, doc_type, version, written_at, current, total, status, start_time, result FROM docs"""

TASK_RUN_STATE_SQL = f"WITH {TASK_STATES} SELECT task_id, task_name, state, info, state_at FROM states"

_STATUS = """
report AS (SELECT coalesce(d.job_id, s.task_id) AS job_id, coalesce(s.state, 'PENDING') AS state,
    CASE WHEN s.state = 'FAILURE' THEN 1 ELSE d.current END AS current,
    CASE WHEN s.state = 'FAILURE' THEN 1 ELSE d.total END AS total,
    CASE WHEN s.state = 'FAILURE' THEN s.info ELSE d.status END AS status,
    CASE WHEN s.state = 'FAILURE' THEN NULL ELSE d.start_time END AS start_time,
    CASE WHEN s.state = 'FAILURE' THEN NULL ELSE d.result END AS result
  FROM docs d FULL JOIN states s ON d.job_id = s.task_id)"""

JOB_STATUS_REPORT_SQL = f"""WITH {DOCUMENTS}, {TASK_STATES}, {_STATUS}
SELECT job_id, state, CAST(current AS INTEGER) AS current, CAST(total AS INTEGER) AS total, status,
       start_time, result FROM report"""

REPLAY_STATUS_POLLS_SQL = f"""WITH {ROUTED},
r AS (SELECT p.request_id,
    arg_max(w.current, w.version) FILTER (WHERE w.current IS NOT NULL) AS current,
    arg_max(w.total, w.version) FILTER (WHERE w.total IS NOT NULL) AS total,
    arg_max(w.status, w.version) FILTER (WHERE w.status IS NOT NULL) AS status
  FROM polls p JOIN record_writes w ON w.job_id = p.job_id AND w.written_at <= p.received_at GROUP BY 1),
e AS (SELECT p.request_id, arg_max(struct_pack(t := event_type, x := exception), (epoch_us(ts), list_position(
    ['task-sent', 'task-received', 'task-started', 'task-retried', 'task-succeeded', 'task-failed', 'task-revoked'], event_type))) AS e
  FROM polls p JOIN task_events ON task_id = p.job_id AND ts <= p.received_at GROUP BY 1)
SELECT p.request_id, p.job_id, p.received_at AS polled_at, CASE e.e.t WHEN 'task-received' THEN 'RECEIVED'
    WHEN 'task-started' THEN 'STARTED' WHEN 'task-retried' THEN 'RETRY' WHEN 'task-succeeded' THEN 'SUCCESS'
    WHEN 'task-failed' THEN 'FAILURE' WHEN 'task-revoked' THEN 'REVOKED' ELSE 'PENDING' END AS state,
  CASE WHEN e.e.t = 'task-failed' THEN 1 ELSE r.current END AS current,
  CASE WHEN e.e.t = 'task-failed' THEN 1 ELSE r.total END AS total,
  CASE WHEN e.e.t = 'task-failed' THEN e.e.x ELSE r.status END AS status
FROM polls p LEFT JOIN r USING (request_id) LEFT JOIN e USING (request_id)"""

_DURATIONS = f"""{FINALS},
base AS (SELECT task_id, min(task_name) AS task_name,
    min(ts) FILTER (WHERE event_type = 'task-sent') AS sent_at,
    min(ts) FILTER (WHERE event_type = 'task-started') AS started_at FROM task_events GROUP BY task_id),
dur AS (SELECT b.task_id, b.task_name, b.sent_at, b.started_at, f.finished_at, f.outcome,
    (epoch_us(b.started_at) - epoch_us(b.sent_at)) / 1e6 AS wait_s,
    (epoch_us(f.finished_at) - epoch_us(b.started_at)) / 1e6 AS run_s
  FROM base b LEFT JOIN finals f USING (task_id))"""

JOB_DURATIONS_SQL = f"WITH {_DURATIONS} SELECT * FROM dur"

JOB_FAILURE_RATES_SQL = f"""WITH {TASK_STATES},
t0 AS (SELECT task_id, coalesce(min(ts) FILTER (WHERE event_type = 'task-sent'), min(ts)) AS t0
       FROM task_events GROUP BY task_id)
SELECT CAST(t0.t0 AS DATE) AS day, s.task_name, count(*) AS n_tasks,
  count(*) FILTER (WHERE state = 'SUCCESS') AS n_success, count(*) FILTER (WHERE state = 'FAILURE') AS n_failure,
  count(*) FILTER (WHERE state = 'REVOKED') AS n_revoked,
  count(*) FILTER (WHERE state NOT IN ('SUCCESS', 'FAILURE', 'REVOKED')) AS n_unfinished,
  count(*) FILTER (WHERE state = 'FAILURE') / count(*) AS failure_rate
FROM states s JOIN t0 USING (task_id) GROUP BY ALL"""

STUCK_JOBS_SQL = f"""WITH {DOCUMENTS}, {TASK_STATES},
j AS (SELECT coalesce(d.job_id, s.task_id) AS job_id, coalesce(s.state, 'PENDING') AS state, d.status,
             greatest(s.state_at, d.written_at) AS last_activity
      FROM docs d FULL JOIN states s ON d.job_id = s.task_id),
a AS (SELECT max(collected_at) AS as_of FROM task_events)
SELECT job_id, state, status, last_activity, (epoch_us(as_of) - epoch_us(last_activity)) / 1e6 AS idle_s
FROM j, a WHERE state IN ('PENDING', 'RECEIVED', 'STARTED', 'RETRY')
  AND (status IS NULL OR status NOT IN ('Finished', 'Spark job finished...', 'Failed'))
  AND (epoch_us(as_of) - epoch_us(last_activity)) / 1e6 > 3600"""

WORKER_LOAD_SQL = """WITH e AS (SELECT DISTINCT * FROM task_events
  WHERE event_type IN ('task-started', 'task-succeeded', 'task-failed'))
SELECT hostname, date_trunc('hour', ts) AS hour,
  count(*) FILTER (WHERE event_type = 'task-started') AS n_started,
  count(*) FILTER (WHERE event_type = 'task-succeeded') AS n_succeeded,
  count(*) FILTER (WHERE event_type = 'task-failed') AS n_failed,
  coalesce(sum(runtime) FILTER (WHERE event_type = 'task-succeeded'), 0.0) AS runtime_s
FROM e GROUP BY ALL"""

TASK_RETRY_COUNTS_SQL = f"""WITH {TASK_STATES},
r AS (SELECT task_id, count(*) FILTER (WHERE event_type = 'task-retried') AS n_retries,
        max(retries) AS max_retries,
        coalesce(list(DISTINCT exception ORDER BY exception) FILTER (
          WHERE event_type = 'task-retried' AND exception IS NOT NULL), []) AS exceptions
      FROM (SELECT DISTINCT * FROM task_events) GROUP BY task_id)
SELECT r.task_id, r.n_retries, r.max_retries, r.exceptions, s.state AS final_state
FROM r JOIN states s USING (task_id) WHERE r.n_retries > 0"""

TASK_EVENT_DEDUP_SQL = """SELECT task_id, task_name, event_type, hostname, ts, runtime, retries, exception, result,
  min(collected_at) AS collected_at, count(*) AS n_copies FROM task_events GROUP BY ALL"""

QUEUE_WAIT_STATS_SQL = f"""WITH {_DURATIONS},
d AS (SELECT CAST(sent_at AS DATE) AS day, task_name, wait_s FROM dur
      WHERE sent_at IS NOT NULL AND wait_s IS NOT NULL)
SELECT day, task_name, count(*) AS n,
  list(wait_s ORDER BY wait_s)[CAST(greatest(ceil(0.5 * count(*)), 1) AS BIGINT)] AS p50_s,
  list(wait_s ORDER BY wait_s)[CAST(greatest(ceil(0.9 * count(*)), 1) AS BIGINT)] AS p90_s,
  list(wait_s ORDER BY wait_s)[CAST(greatest(ceil(0.99 * count(*)), 1) AS BIGINT)] AS p99_s,
  max(wait_s) AS max_s FROM d GROUP BY day, task_name"""

ORPHAN_JOBS_SQL = """WITH r AS (SELECT job_id AS id, count(*) AS n FROM record_writes GROUP BY job_id),
e AS (SELECT task_id AS id, count(*) AS n, min(task_name) AS task_name FROM task_events GROUP BY task_id)
SELECT id, 'record_only' AS side, CAST(NULL AS VARCHAR) AS task_name, n AS n_rows
FROM r WHERE id NOT IN (SELECT id FROM e)
UNION ALL SELECT id, 'events_only', task_name, n FROM e WHERE id NOT IN (SELECT id FROM r)"""

FALSE_SUCCESS_JOBS_SQL = f"""WITH {DOCUMENTS}, {TASK_STATES}
SELECT d.job_id, s.task_name, d.status, s.state_at, s.info AS task_result
FROM docs d JOIN states s ON d.job_id = s.task_id WHERE s.state = 'SUCCESS' AND d.status = 'Failed'"""

JOB_PHASE_SUMMARY_SQL = f"""WITH {DOCUMENTS}
SELECT index_name, CASE WHEN status = 'Spark job pending' THEN 'pending'
    WHEN status IN ('Started', 'Spark job started...') THEN 'started'
    WHEN status IN ('Finished', 'Spark job finished...') THEN 'finished'
    WHEN status = 'Failed' THEN 'failed' ELSE 'other' END AS phase,
  count(*) AS n_jobs, avg(current) AS mean_current FROM docs GROUP BY ALL"""

STORE_JOB_RESULTS_SQL = """SELECT job_id, arg_max(result, version) AS result FROM record_writes
WHERE result IS NOT NULL GROUP BY job_id"""
