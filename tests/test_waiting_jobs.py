"""Jobs that wait are run together, each failing alone, and their status is found afterwards."""

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from colcensus.functions.text import name_uuid
from colcensus.operators import files, jobs
from colcensus.plans import service_jobs
from colcensus.sinks.record_store import SCHEMA
from tests.conftest import make_tables

DAY = dt.datetime(2016, 3, 1)
STATISTICS, WORDS = "tasks.spark_data_statistics", "tasks.spark_wordcount_task"


def folder_of(spark, path, inputs, writes):
    uploads, lines = make_tables(spark, [(1, "good.csv"), (2, "short.csv"), (3, "plain"), (4, "empty")], [
        (1, 0, "a,b"), (1, 1, "1,é"), (1, 2, "1,y"), (2, 0, "a,b"), (2, 1, "1"), (3, 5, "to be or  be")])
    tables = {"uploads": uploads, "upload_lines": lines,
              "job_inputs": spark.createDataFrame(inputs, "job_id string, task_name string, upload_id bigint, submitted_at timestamp_ntz"),
              "record_writes": spark.createDataFrame(writes, SCHEMA),
              "task_events": spark.createDataFrame([], "task_id string, task_name string, event_type string, ts timestamp_ntz, exception string, result string")}
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def write(job_id, version, current, status, total=None, start=None, result=None):
    return (job_id, "i", "d", version, DAY, current, total, status, start, result, DAY)


def test_waiting_jobs_run_together_and_fail_alone(spark, tmp_path):
    inputs = [("good", STATISTICS, 1), ("short", STATISTICS, 2), ("named otherwise", STATISTICS, 3), ("no lines", STATISTICS, 4),
              ("no upload", STATISTICS, 9), ("words", WORDS, 3), ("no words", WORDS, 4), ("words of nothing", WORDS, 9),
              ("done", STATISTICS, 1), ("other", "tasks.spark_data_extraction", 1), ("again", STATISTICS, 1)]
    writes = [write("done", 1, 0, "Spark job pending", 100, DAY), write("done", 2, 100, "Finished", result="{}"),
              write("again", 4, 1, "Started", result="old"), write("words", 1, 0, "Spark job pending", 7, DAY)]
    data = folder_of(spark, tmp_path / "data", [(*x, DAY + dt.timedelta(hours=k)) for k, x in enumerate(inputs)], writes)
    store = str(tmp_path / "store")
    found = {r.job_id: r for r in service_jobs.run_unfinished_jobs(spark, data, store).collect()}
    assert set(found) == {x[0] for x in inputs} - {"done", "other"}
    finished = {"good": {"total_records": 2, "a": 1, "b": 2}, "again": {"total_records": 2, "a": 1, "b": 2},
                "named otherwise": {"total_records": 0, "to be or  be": 0},
                "words": {"": 1, "be": 2, "or": 1, "to": 1}, "no words": {}}
    for job_id, result in finished.items():
        assert (found[job_id].current, json.loads(found[job_id].result)) == (100, result)
    for job_id in ("short", "no lines", "no upload"):
        assert (found[job_id].current, found[job_id].total, found[job_id].status, found[job_id].result) == (0, 100, "Failed", "")
    assert (found["words of nothing"].current, found["words of nothing"].status, found["words of nothing"].result) == (1, "Spark job started...", None)
    assert (found["good"].start_time, found["words"].total, found["again"].total, found["again"].start_time) == (DAY, 7, None, None)

    assert [r.job_id for r in service_jobs.run_unfinished_jobs(spark, data, store).collect()] == ["words of nothing"]
    stored = spark.read.parquet(store)
    assert stored.where("job_id IN ('done', 'other')").count() == 0
    steps = stored.where("job_id = 'good'").orderBy("version").collect()
    assert [(r.current, r.status) for r in steps] == [(0, "Spark job pending"), (1, "Started"), (100, "Finished")]


def test_jobs_run_with_defaults_are_found_by_their_id(spark, tmp_path):
    data = folder_of(spark, tmp_path / "data", [], [])
    url = "s3n://bucket/good.csv"
    for job, kind in ((service_jobs.run_statistics_job, "statistics"), (service_jobs.run_wordcount_job, "wordcount")):
        record = job(spark, data, url).first()
        status = service_jobs.job_status_lookup(spark, data, service_jobs.default_job_id(kind, url)).collect()
        assert [(r.state, r.current, r.result) for r in status] == [("PENDING", 100, record.result)]
    gone = service_jobs.run_wordcount_job(spark, data, "s3n://bucket/none", service_jobs.default_job_id("wordcount", url)).first()
    assert (gone.current, gone.result) == (1, None)  # a new run keeps nothing of the one before
    assert service_jobs.job_status_lookup(spark, data, "unknown").count() == 0


def test_history_of_answers(spark):
    writes = spark.createDataFrame([(*write("j", v, c, s, t)[:4], DAY + dt.timedelta(minutes=m), *write("j", v, c, s, t)[5:]) for v, c, s, t, m in (
        (1, 0, "pending", 100, 0), (3, 100, "done", None, 5), (2, 1, "late", None, 9))], SCHEMA)
    events = spark.createDataFrame([("j", "t", "task-failed", DAY + dt.timedelta(minutes=9), "broken", None),
                                    ("j", "t", "task-started", DAY + dt.timedelta(minutes=9), None, None)],
                                   "task_id string, task_name string, event_type string, ts timestamp_ntz, exception string, result string")
    polls = spark.createDataFrame([(k, job, DAY + dt.timedelta(minutes=m)) for k, (job, m) in enumerate(
        [("j", -1), ("j", 0), ("j", 4), ("j", 5), ("j", 8), ("j", 9), ("j", 99), ("k", 5)])], "request_id bigint, job_id string, received_at timestamp_ntz")
    told = sorted(jobs.replay_status_polls(polls, jobs.status_history(writes, events)).collect())
    nothing, pending, done, failed = ("PENDING", None, None, None), ("PENDING", 0, 100, "pending"), ("PENDING", 100, 100, "done"), ("FAILURE", 1, 1, "broken")
    assert [tuple(r)[3:] for r in told] == [nothing, pending, pending, done, done, failed, failed, nothing]


def test_name_ids_equal_pythons(spark):
    names = ["", "a", "statistics:s3n://bucket/é.csv"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select("n", name_uuid(uuid.NAMESPACE_URL, F.col("n")).alias("id")).collect()
    assert {r.n: r.id for r in rows} == {n: str(uuid.uuid5(uuid.NAMESPACE_URL, n)) for n in names}


def test_device_statistics_count_null_as_a_value(spark):
    rows = spark.createDataFrame([("h", "d", None, "o", None), ("-1", None, None, "o", "c")], "a string, b string, c string, d string, e string")
    assert tuple(files.device_statistics(rows).first()) == (2, 1, 2, 1, 1, 2)
