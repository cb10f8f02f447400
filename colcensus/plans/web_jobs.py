"""Jobs over the web front end's access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colcensus.operators import web as R
from colcensus.operators.profiling import column_profile
from colcensus.plans.sql_common import FINALS, ROUTED
from colcensus.sources.tables import read_table


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "web_requests")


def route_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests, errors and mean latency per method and route."""
    return R.route_request_counts(_requests(spark, data_dir))


def status_poll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: status polls, failed polls, first and last poll."""
    return R.status_poll_summary(_requests(spark, data_dir))


def upload_sign_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload-signing requests decoded into file name, type and extension."""
    return R.sign_requests(_requests(spark, data_dir))


def client_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests, submissions, polls, signing requests and errors per client address."""
    return R.client_activity(_requests(spark, data_dir))


def late_status_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status polls made after the job's first final queue event, per job."""
    return R.late_status_polls(_requests(spark, data_dir), read_table(spark, data_dir, "task_events"))


def submission_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from each accepted submission to its job's first final queue event."""
    return R.submission_latency(_requests(spark, data_dir), read_table(spark, data_dir, "task_events"))


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 response times per method and route."""
    return R.approx_response_quantiles(_requests(spark, data_dir))


def web_requests_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and exact distinct values of every access-log column."""
    return column_profile(_requests(spark, data_dir))


# ---- reference SQL (DuckDB) stating each job's result --------------------

ROUTE_REQUEST_COUNTS_SQL = f"""WITH {ROUTED}
SELECT date_trunc('hour', received_at) AS hour, method, route, count(*) AS n,
  count(*) FILTER (WHERE status_code >= 500) AS n_error,
  count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS n_client_error, avg(response_ms) AS mean_ms
FROM routed GROUP BY ALL"""

STATUS_POLL_SUMMARY_SQL = f"""WITH {ROUTED}
SELECT job_id, CASE WHEN count(*) FILTER (WHERE route_kind = 'wordcount')
                      > count(*) FILTER (WHERE route_kind = 'statistics') THEN 'wordcount' ELSE 'statistics' END
         AS route_kind,
  count(*) AS n_polls, count(*) FILTER (WHERE status_code >= 500) AS n_failed,
  min(received_at) AS first_poll, max(received_at) AS last_poll FROM polls GROUP BY job_id"""

UPLOAD_SIGN_REQUESTS_SQL = """WITH s AS (
  SELECT request_id, received_at, status_code,
         CASE WHEN contains(path, '?') THEN substr(path, strpos(path, '?') + 1) END AS q
  FROM web_requests WHERE method = 'GET' AND split_part(path, '?', 1) = '/upload/sign_s3'),
p AS (SELECT *, list_filter(string_split(q, '&'), lambda x: split_part(x, '=', 1) = 'file_name')[1] AS fn_pair,
                list_filter(string_split(q, '&'), lambda x: split_part(x, '=', 1) = 'file_type')[1] AS ft_pair
      FROM s),
d AS (SELECT *, CASE WHEN fn_pair IS NOT NULL THEN url_decode(replace(
                  CASE WHEN contains(fn_pair, '=') THEN substr(fn_pair, strpos(fn_pair, '=') + 1) ELSE '' END,
                  '+', ' ')) END AS file_name,
               CASE WHEN ft_pair IS NOT NULL THEN url_decode(replace(
                  CASE WHEN contains(ft_pair, '=') THEN substr(ft_pair, strpos(ft_pair, '=') + 1) ELSE '' END,
                  '+', ' ')) END AS file_type FROM p)
SELECT request_id, received_at, file_name, file_type,
  CASE WHEN contains(file_name, '.') THEN
    translate(string_split(file_name, '.')[-1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS ext,
  status_code FROM d"""

CLIENT_ACTIVITY_SQL = f"""WITH {ROUTED},
t AS (SELECT r.*, p.job_id AS poll_id FROM routed r LEFT JOIN polls p USING (request_id))
SELECT CAST(received_at AS DATE) AS day, client_ip, count(*) AS n_requests,
  count(*) FILTER (WHERE method = 'POST' AND route IN ('/statistics', '/spark_task')) AS n_submissions,
  count(poll_id) AS n_polls,
  count(*) FILTER (WHERE method = 'GET' AND split_part(path, '?', 1) = '/upload/sign_s3') AS n_sign,
  count(*) FILTER (WHERE status_code >= 500) AS n_errors, count(DISTINCT poll_id) AS distinct_jobs
FROM t GROUP BY ALL"""

LATE_STATUS_POLLS_SQL = f"""WITH {ROUTED}, {FINALS}
SELECT p.job_id, f.finished_at, count(*) AS n_late_polls, max(p.received_at) AS last_poll,
  (epoch_us(max(p.received_at)) - epoch_us(f.finished_at)) / 1e6 AS wasted_s
FROM polls p JOIN finals f ON p.job_id = f.task_id WHERE p.received_at > f.finished_at
GROUP BY p.job_id, f.finished_at"""

SUBMISSION_LATENCY_SQL = f"""WITH {ROUTED}, {FINALS},
a AS (SELECT request_id, lower(regexp_extract(location, '/(?:statistics|wordcount)/([^/?#]+)', 1)) AS job_id,
             received_at AS submitted_at FROM routed
      WHERE method = 'POST' AND route IN ('/statistics', '/spark_task') AND status_code = 202
        AND location IS NOT NULL)
SELECT a.request_id, a.job_id, a.submitted_at, f.finished_at, f.outcome,
  (epoch_us(f.finished_at) - epoch_us(a.submitted_at)) / 1e6 AS latency_s
FROM a LEFT JOIN finals f ON a.job_id = f.task_id"""

_WEB_COLS = ("request_id", "received_at", "client_ip", "method", "path", "status_code", "response_ms",
             "location", "user_agent", "logged_at")

WEB_REQUESTS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS pos, '{c}' AS column_name, "
    f"count(DISTINCT {c}) + coalesce(max(CAST({c} IS NULL AS BIGINT)), 0) AS n_distinct, "
    f"count(*) AS total_records FROM web_requests" for i, c in enumerate(_WEB_COLS))
