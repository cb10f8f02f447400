"""The keyed result store, the job-record store and the service's three jobs."""

import json

from pyspark.sql import functions as F

from colcensus.plans import service_jobs
from colcensus.sinks.keyed_store import KeyedStore
from colcensus.sinks.record_store import JobRecordStore


def test_keyed_store_replaces_only_written_ids(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "results"), "job_id")
    store.write(spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "3")], "job_id string, result string"))
    store.write(spark.createDataFrame([("b", ""), ("d", "4")], "job_id string, result string"))
    got = {r.job_id: r.result for r in store.read_all().collect()}
    assert got == {"a": "1", "b": "", "c": "3", "d": "4"}
    assert [r.result for r in store.read("b").collect()] == [""]
    assert store.read("zzz").count() == 0


def test_keyed_store_replayed_batch_is_idempotent(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "s"), "k")
    df = spark.createDataFrame([("x", 1)], "k string, v int")
    store.write(df, batch_id=3)
    store.write(df.withColumn("v", F.lit(2)), batch_id=3)
    assert [r.v for r in store.read_all().collect()] == [2]


def test_record_store_folds_partial_updates(spark, tmp_path):
    rec = JobRecordStore(spark, str(tmp_path / "rec"), "idx", "doc")
    rec.create("j1", "Spark job pending")
    rec.update("j1", current=1, status="Started", result="")
    done = rec.update_with_result("j1", 100, "Finished",
                                  spark.createDataFrame([('{"a":1}',)], "result string"))
    assert done
    assert not rec.update_with_result("j1", 100, "Finished", spark.createDataFrame([], "result string"))
    r = rec.read("j1").collect()[0]
    assert (r.current, r.total, r.status, r.result) == (100, 100, "Finished", '{"a":1}')
    assert r.start_time is not None
    versions = [w.version for w in rec.writes().orderBy("version").collect()]
    assert versions == [1, 2, 3]


def test_statistics_job_records_each_step(spark, sf0001, tmp_path):
    path = str(tmp_path / "records")
    doc = service_jobs.run_statistics_job(spark, sf0001, job_id="job-1", records_path=path).collect()[0]
    assert (doc.job_id, doc.current, doc.total, doc.status) == ("job-1", 100, 100, "Finished")
    assert "total_records" in json.loads(doc.result)
    writes = spark.read.parquet(path).orderBy("version").collect()
    assert [(w.current, w.status) for w in writes] == [
        (0, "Spark job pending"), (1, "Started"), (100, "Finished")]


def test_statistics_job_fails_visibly(spark, sf0001, tmp_path):
    doc = service_jobs.run_statistics_job(spark, sf0001, url="s3n://nowhere/missing.csv", job_id="j",
                                          records_path=str(tmp_path / "r")).collect()[0]
    assert (doc.current, doc.total, doc.status, doc.result) == (0, 100, "Failed", "")


def test_wordcount_job_unknown_url_stays_started(spark, sf0001, tmp_path):
    doc = service_jobs.run_wordcount_job(spark, sf0001, url="s3n://nowhere/x.txt", job_id="w",
                                         records_path=str(tmp_path / "r")).collect()[0]
    assert (doc.current, doc.status) == (1, "Spark job started...")


def test_device_job_publishes_report(spark, sf0001, tmp_path):
    doc = service_jobs.run_device_statistics_job(spark, sf0001, job_id="d",
                                                 records_path=str(tmp_path / "r")).collect()[0]
    assert doc.status == "Spark job finished..."
    assert set(json.loads(doc.result)) == {"total_records", "num_uniq_handles", "num_unique_deviceid",
                                          "num_unique_devicetypes", "num_unique_deviceos",
                                          "num_unique_dev_country"}


def test_rerun_with_same_job_id_supersedes(spark, sf0001, tmp_path):
    path = str(tmp_path / "records")
    service_jobs.run_statistics_job(spark, sf0001, job_id="again", records_path=path)
    doc = service_jobs.run_statistics_job(spark, sf0001, url="s3n://nowhere/x.csv", job_id="again",
                                          records_path=path).collect()[0]
    assert (doc.status, doc.current) == ("Failed", 0)
    assert [w.version for w in spark.read.parquet(path).orderBy("version").collect()] == [1, 2, 3, 4, 5, 6]
