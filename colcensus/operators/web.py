"""Reports over the web front end's access log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colcensus.functions.fields import hour_of, seconds_between
from colcensus.functions.urls import (
    SIGN_ROUTE,
    SUBMIT_ROUTES,
    extension,
    location_job_id,
    path_before_query,
    percent_decode,
    poll_job_id,
    poll_kind,
    query_param,
    route_of,
    s3a_path,
    url_bucket,
    url_key,
    url_scheme,
)
from colcensus.operators.jobs import _final_outcome


def with_route(requests: DataFrame) -> DataFrame:
    return requests.withColumn("route", route_of("path"))


def route_request_counts(requests: DataFrame) -> DataFrame:
    """Hourly requests, server and client errors and mean latency per (method, route)."""
    s = F.col("status_code")
    return with_route(requests).groupBy(
        hour_of("received_at"), "method", "route").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(s >= 500).alias("n_error"),
        F.count_if((s >= 400) & (s <= 499)).alias("n_client_error"),
        F.avg("response_ms").alias("mean_ms"))


def status_polls(requests: DataFrame) -> DataFrame:
    """GET status polls with ``job_id`` (lower-cased) and ``route_kind``."""
    return requests.where(F.col("method") == "GET").withColumn("job_id", poll_job_id("path")) \
        .withColumn("route_kind", poll_kind("path")).where(F.col("job_id").isNotNull())


def status_poll_summary(requests: DataFrame) -> DataFrame:
    polls = status_polls(requests)
    agg = polls.groupBy("job_id").agg(
        F.count_if(F.col("route_kind") == "statistics").alias("_n_stat"),
        F.count_if(F.col("route_kind") == "wordcount").alias("_n_word"),
        F.count(F.lit(1)).alias("n_polls"),
        F.count_if(F.col("status_code") >= 500).alias("n_failed"),
        F.min("received_at").alias("first_poll"),
        F.max("received_at").alias("last_poll"))
    kind = F.when(F.col("_n_word") > F.col("_n_stat"), "wordcount").otherwise("statistics")
    return agg.select("job_id", kind.alias("route_kind"), "n_polls", "n_failed",
                      "first_poll", "last_poll")


def sign_requests(requests: DataFrame) -> DataFrame:
    """Upload-signing requests decoded into file name, type and extension."""
    s = requests.where((F.col("method") == "GET") & (path_before_query("path") == SIGN_ROUTE))
    fn = query_param("path", "file_name")
    return s.select("request_id", "received_at", fn.alias("file_name"),
                    query_param("path", "file_type").alias("file_type"),
                    extension(fn).alias("ext"), "status_code")


def client_activity(requests: DataFrame) -> DataFrame:
    r = with_route(requests)
    is_submit = (F.col("method") == "POST") & F.col("route").isin(*SUBMIT_ROUTES)
    poll_id = F.when(F.col("method") == "GET", poll_job_id("path"))
    is_sign = (F.col("method") == "GET") & (path_before_query("path") == SIGN_ROUTE)
    t = r.select(F.to_date("received_at").alias("day"), "client_ip", "status_code",
                 is_submit.alias("sub"), poll_id.alias("poll_id"), is_sign.alias("sign"))
    return t.groupBy("day", "client_ip").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if("sub").alias("n_submissions"),
        F.count_if(F.col("poll_id").isNotNull()).alias("n_polls"),
        F.count_if("sign").alias("n_sign"),
        F.count_if(F.col("status_code") >= 500).alias("n_errors"),
        F.count_distinct("poll_id").alias("distinct_jobs"))


def late_status_polls(requests: DataFrame, task_events: DataFrame) -> DataFrame:
    """Polls that arrived after their job's first final queue event."""
    fin = _final_outcome(task_events).select(F.col("task_id").alias("job_id"), "finished_at")
    polls = status_polls(requests).select("job_id", "received_at")
    late = polls.join(fin, "job_id").where(F.col("received_at") > F.col("finished_at"))
    agg = late.groupBy("job_id", "finished_at").agg(
        F.count(F.lit(1)).alias("n_late_polls"), F.max("received_at").alias("last_poll"))
    return agg.withColumn("wasted_s", seconds_between("finished_at", "last_poll"))


def submission_latency(requests: DataFrame, task_events: DataFrame) -> DataFrame:
    """Time from an accepted submission to its job's first final queue event."""
    r = with_route(requests)
    acc = r.where((F.col("method") == "POST") & F.col("route").isin(*SUBMIT_ROUTES)
                  & (F.col("status_code") == 202) & F.col("location").isNotNull())
    acc = acc.select("request_id", location_job_id("location").alias("job_id"),
                     F.col("received_at").alias("submitted_at"))
    fin = _final_outcome(task_events).withColumnRenamed("task_id", "job_id")
    j = acc.join(fin, "job_id", "left")
    return j.select("request_id", "job_id", "submitted_at", "finished_at", "outcome",
                    seconds_between("submitted_at", "finished_at").alias("latency_s"))


def approx_response_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p95 and p99 response times per (method, route) from mergeable quantile sketches."""
    agg = with_route(requests).groupBy("method", "route").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("response_ms", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return agg.select("method", "route", "n", F.col("q")[0].alias("p50_ms"),
                      F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"))


def normalize_upload_urls(uploads: DataFrame) -> DataFrame:
    """Scheme, bucket, decoded object key and readable ``s3a://`` path per upload."""
    bucket = url_bucket("url")
    return uploads.select(
        "upload_id", url_scheme("url").alias("scheme"), bucket.alias("bucket"),
        F.when(bucket.isNotNull(), percent_decode(url_key("url"))).alias("object_key"),
        s3a_path("url").alias("path"))
