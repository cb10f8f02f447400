"""The service's jobs: run one for an upload or file, run all that wait, and look up a job's status.

Each job writes the pending document before any work, then the started update,
then the finished (or, for the statistics job, failed) update with the result,
into a job-record store; it returns the job's document after the run. Results
are computed and written by Spark; only yes/no facts reach the driver.

Unless a caller names another one, all jobs over a folder of tables share one
record store, where :func:`job_status_lookup` finds them.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colcensus.functions.urls import same_object_url
from colcensus.operators import devices as D
from colcensus.operators import jobs as J
from colcensus.operators import uploads as U
from colcensus.operators import words as W
from colcensus.plans.outputs import run_folder
from colcensus.session import lasting_dir, materialise
from colcensus.sinks.record_store import JobRecordStore
from colcensus.sinks.render import report_json
from colcensus.sources.files import read_uploaded_files
from colcensus.sources.tables import read_table
from colcensus.sources.uploads import clean_lines, device_upload_lines

DEFAULT_URL = "s3n://profiling-inbox/devices.csv"
STATISTICS_INDEX = ("spark-data-statistics", "data-statistics-job")
WORDCOUNT_INDEX = ("spark-wordcount-task", "wordcount-job")


def default_job_id(kind: str, url: str) -> str:
    """A stable job id for a job kind and URL, used when the caller gives none."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{kind}:{url}"))


def find_upload(uploads: DataFrame, url: str):
    """The upload stored at ``url`` (``s3n`` read as ``s3a``): latest upload time, then greatest id."""
    hit = uploads.where(same_object_url("url") == same_object_url(F.lit(url))) \
        .orderBy(F.col("uploaded_at").desc(), F.col("upload_id").desc()).select("upload_id").first()
    return None if hit is None else hit["upload_id"]


def _one_upload(spark, data_dir, upload_id):
    uploads = read_table(spark, data_dir, "uploads").where(F.col("upload_id") == upload_id)
    lines = read_table(spark, data_dir, "upload_lines").where(F.col("upload_id") == upload_id)
    return uploads, lines


def records_of(spark: SparkSession, data_dir: str) -> str:
    """Where the jobs over ``data_dir`` keep their records."""
    return lasting_dir(spark, f"job_records/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}")


def _store(spark, data_dir, records_path, index):
    return JobRecordStore(spark, records_path or records_of(spark, data_dir), *index)


def run_statistics_job(spark: SparkSession, data_dir: str, url: str = DEFAULT_URL,
                       job_id: str = None, records_path: str = None) -> DataFrame:
    """Profile one upload and record progress; a failed profile ends as ``Failed``."""
    job_id = job_id or default_job_id("statistics", url)
    store = _store(spark, data_dir, records_path, STATISTICS_INDEX)
    store.create(job_id, "Spark job pending")
    store.update(job_id, current=1, status="Started", result="")
    upload_id = find_upload(read_table(spark, data_dir, "uploads"), url)
    done = False
    if upload_id is not None:
        uploads, lines = _one_upload(spark, data_dir, upload_id)
        try:
            results = U.profile_result_json(U.profile_uploads(uploads, lines))
            done = store.update_with_result(job_id, 100, "Finished", results)
        except Exception:
            store.update(job_id, current=0, status="Failed", result="")
            raise
    if not done:
        store.update(job_id, current=0, status="Failed", result="")
    return store.read(job_id)


def run_file_statistics_job(spark: SparkSession, path: str, job_id: str = None, records_path: str = None,
                            data_dir: str = "") -> DataFrame:
    """Profile the delimited file at ``path``, whatever its name, and record progress with the jobs over ``data_dir``.

    Any error - no such file, no lines, a data line shorter than the header -
    ends as ``Failed`` in the returned record.
    """
    job_id = job_id or default_job_id("statistics", path)
    store = _store(spark, data_dir, records_path, STATISTICS_INDEX)
    store.create(job_id, "Spark job pending")
    store.update(job_id, current=1, status="Started", result="")
    try:
        uploads, lines = read_uploaded_files(spark, path)
        as_delimited = uploads.withColumn("object_name", F.lit("file.csv"))
        done = store.update_with_result(job_id, 100, "Finished", U.profile_result_json(U.profile_uploads(as_delimited, lines)))
    except Exception as error:
        logging.getLogger(__name__).warning("job %s failed: %s", job_id, error)
        done = False
    if not done:
        store.update(job_id, current=0, status="Failed", result="")
    return store.read(job_id)


def job_status_lookup(spark: SparkSession, data_dir: str, job_id: str = None, records_path: str = None) -> DataFrame:
    """The status answer for one job id; by default that of the job written last.

    Records of jobs that this library ran count like those of the table;
    ``records_path`` names their store if they were given one. An unknown id gives no row.
    """
    writes = read_table(spark, data_dir, "record_writes")
    if job_id is None:
        last = writes.agg(F.max(F.struct("written_at", "job_id")).alias("last")).first()["last"]
        job_id = last and last["job_id"]
    stored = _store(spark, data_dir, records_path, STATISTICS_INDEX).run_writes(job_id)
    own = writes.where(F.col("job_id") == F.lit(job_id))
    # A run of this library is later than what the table knows, whatever its versions are.
    before = own.agg(F.max("version")).first()[0] or 0
    own = own.unionByName(stored.withColumn("version", F.col("version") + F.lit(before)), allowMissingColumns=True)
    events = read_table(spark, data_dir, "task_events").where(F.col("task_id") == F.lit(job_id))
    return J.status_report(J.job_documents(own), J.task_run_state(events))


def run_wordcount_job(spark: SparkSession, data_dir: str, url: str = DEFAULT_URL,
                      job_id: str = None, records_path: str = None) -> DataFrame:
    """Count the words of one upload and record them; an unknown URL stays at current 1."""
    job_id = job_id or default_job_id("wordcount", url)
    store = _store(spark, data_dir, records_path, WORDCOUNT_INDEX)
    store.create(job_id, "Spark job pending")
    store.update(job_id, current=1, status="Spark job started...")
    upload_id = find_upload(read_table(spark, data_dir, "uploads"), url)
    if upload_id is not None:
        _, lines = _one_upload(spark, data_dir, upload_id)
        cleaned = clean_lines(lines)
        counts = W.word_count(cleaned)
        one = spark.range(1).select(F.lit(upload_id).alias("upload_id"))
        results = W.word_count_json(counts, one)
        store.update_with_result(job_id, 100, "Spark job finished...", results)
    return store.read(job_id)


def run_device_statistics_job(spark: SparkSession, data_dir: str, url: str = DEFAULT_URL,
                              job_id: str = None, records_path: str = None) -> DataFrame:
    """The device report of one devices upload; no report possible leaves current at 1."""
    job_id = job_id or default_job_id("device_statistics", url)
    store = _store(spark, data_dir, records_path, STATISTICS_INDEX)
    store.create(job_id, "Spark job pending")
    store.update(job_id, current=1, status="Spark job started...")
    upload_id = find_upload(read_table(spark, data_dir, "uploads"), url)
    if upload_id is not None:
        uploads, lines = _one_upload(spark, data_dir, upload_id)
        report = D.device_report(device_upload_lines(uploads, lines))
        results = report_json(report, D.REPORT_COLUMNS)
        store.update_with_result(job_id, 100, "Spark job finished...", results)
    return store.read(job_id)


def run_unfinished_jobs(spark: SparkSession, data_dir: str, records_path: str = None) -> DataFrame:
    """Run every submitted statistics and word-count job whose record shows no end; return their records after the run.

    All jobs of a kind share one plan, in which an upload that can't be profiled
    only lacks a result, so it fails for itself. Updates go to the store at
    ``records_path``, by default a new one, whose writes continue those of the
    ``record_writes`` table. If a run is cut off, its jobs stay unfinished, and the next
    run with the same store takes them up again.
    """
    store = JobRecordStore(spark, records_path or f"{run_folder(spark, 'run_unfinished_jobs')}/records", *STATISTICS_INDEX)

    def writes() -> DataFrame:
        return read_table(spark, data_dir, "record_writes").unionByName(store.writes(), allowMissingColumns=True)

    index = {"statistics": STATISTICS_INDEX, "wordcount": WORDCOUNT_INDEX}
    is_statistics = F.col("kind") == "statistics"
    jobs = materialise(J.unfinished_jobs(read_table(spark, data_dir, "job_inputs"), J.job_documents(writes())).withColumns({
        name: F.when(is_statistics, index["statistics"][k]).otherwise(index["wordcount"][k])
        for k, name in enumerate(("index_name", "doc_type"))}), "unfinished_jobs")

    def update(rows: DataFrame, step: int, current: int, status: str | F.Column, result: str | F.Column = None, **fields) -> None:
        store.append(rows.select(
            "job_id", "index_name", "doc_type", (F.coalesce("version", F.lit(0)) + step).alias("version"),
            F.lit(current).alias("current"), (F.lit(status) if isinstance(status, str) else status).alias("status"),
            (F.lit(result) if not isinstance(result, F.Column) else result).alias("result"), *(v.alias(k) for k, v in fields.items())))

    update(jobs.where("version IS NULL"), 1, 0, "Spark job pending", total=F.lit(100), start_time=F.col("submitted_at"))
    update(jobs, 2, 1, F.when(is_statistics, "Started").otherwise("Spark job started..."), F.when(is_statistics, ""))

    uploads, lines = (read_table(spark, data_dir, t) for t in ("uploads", "upload_lines"))
    for kind, status in (("statistics", "Finished"), ("wordcount", "Spark job finished...")):
        waiting = jobs.where(F.col("kind") == kind)
        wanted = materialise(uploads.join(waiting, "upload_id", "left_semi").select(
            "upload_id", F.lit("file.csv").alias("object_name")), f"unfinished_{kind}_uploads")  # read as delimited, whatever the name
        own = lines.join(wanted, "upload_id", "left_semi")
        results = (U.profile_result_json(U.profile_uploads(wanted, own)) if kind == "statistics"
                   else W.word_count_json(W.word_count(clean_lines(own)), wanted.select("upload_id")))
        results = materialise(results, f"unfinished_{kind}_results")
        update(waiting.join(results, "upload_id"), 3, 100, status, F.col("result"))
        if kind == "statistics":
            update(waiting.join(results, "upload_id", "left_anti"), 3, 0, "Failed", "")
    done = J.job_documents(writes().join(jobs, "job_id", "left_semi"))
    return done.select("job_id", *J.RECORD_FIELDS)


def statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics job for the default devices file, returning its job document."""
    return run_statistics_job(spark, data_dir)


def wordcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-count job for the default file, returning its job document."""
    return run_wordcount_job(spark, data_dir)


def device_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device-report job for the default devices file, returning its job document."""
    return run_device_statistics_job(spark, data_dir)
