"""Column summaries, recovered handles, exact percentiles, zone-free hours and jobs on files."""

import datetime as dt
import json
import math
import random

from pyspark.sql import functions as F

from colcensus.functions.fields import hour_of
from colcensus.operators import devices, uploads
from colcensus.operators.profiling import exact_percentiles
from colcensus.plans import service_jobs
from tests.conftest import make_tables


def test_column_summary(spark):
    tables = make_tables(spark, [(1, "a.csv"), (2, "short.csv"), (3, "bare.csv")], [
        (1, 0, "k,v"), (1, 1, "b,1"), (1, 2, "a,+3.0"), (1, 3, "a,1e5"), (1, 4, "b,"),
        (2, 0, "k,v"), (2, 1, "x"), (3, 0, "k")])
    got = {(r.upload_id, r.pos): tuple(r)[2:] for r in
           uploads.column_summary(*tables, uploads.delimited_headers(*tables)).collect()}
    assert got == {(1, 0): ("k", "a", 2, 0, None, None, None, None),
                   (1, 1): ("v", "", 1, 2, 1.0, 3.0, 2.0, math.sqrt(2)),
                   (3, 0): ("k", None, 0, 0, None, None, None, None)}


def test_missing_handles_are_recovered_only_where_one_is_known(spark):
    rows = spark.createDataFrame(
        [("h", "d"), (None, "d"), ("x-1", "d"), ("a", "two"), ("b", "two"), ("-1", "two"), ("-1", None), ("", "e"), (None, "e")],
        "handle string, device_id string")
    got = sorted(devices.recover_missing_handles(rows).collect(), key=str)
    assert got == sorted([("h", "d", False), ("h", "d", True), ("h", "d", True), ("a", "two", False), ("b", "two", False),
                          ("-1", "two", False), ("-1", None, False), ("", "e", False), ("", "e", True)],
                         key=lambda r: str(spark.createDataFrame([r], "handle string, device_id string, recovered boolean").first()))


def test_percentiles_are_nearest_ranks(spark):
    draw = random.Random(3)
    groups = {"a": [draw.choice([0.25, 0.5, 3.0, draw.random() * 40]) for _ in range(200)], None: [1.5] * 10, "c": [-2.5]}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v double")
    got = exact_percentiles(rows, ["k"], "v", {"half": 0.5, "most": 0.9}).collect()
    assert {r.k: (r.n, r.half, r.most, r.greatest) for r in got} == {
        k: (len(vs), sorted(vs)[math.ceil(len(vs) / 2) - 1], sorted(vs)[-(-len(vs) * 9 // 10) - 1], max(vs))
        for k, vs in groups.items()}


def test_hours_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = spark.createDataFrame([("2016-03-13 02:30:01.5",), ("2016-03-13 03:30:00",)], "t string")
        got = text.select(F.col("t").cast("timestamp_ntz").alias("t")).select(hour_of("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.hour for r in got] == [dt.datetime(2016, 3, 13, 2), dt.datetime(2016, 3, 13, 3)]


def test_statistics_job_on_a_file_and_its_status(spark, sf0001, tmp_path):
    file, records = tmp_path / "any name", str(tmp_path / "records")
    file.write_bytes(b"\xef\xbb\xbfa,b\r\n1,2\r\n1,3\n")
    done = service_jobs.run_file_statistics_job(spark, str(file), "job-1", records).first()
    assert (done.current, done.status, json.loads(done.result)) == (100, "Finished", {"total_records": 2, "a": 1, "b": 2})
    status = service_jobs.job_status_lookup(spark, sf0001, "job-1", records).collect()
    assert [(r.state, r.current, r.status) for r in status] == [("PENDING", 100, "Finished")]
    assert service_jobs.job_status_lookup(spark, sf0001, "JOB-1", records).count() == 0
    gone = service_jobs.run_file_statistics_job(spark, str(tmp_path / "none"), "job-2", records).first()
    assert (gone.current, gone.total, gone.status, gone.result) == (0, 100, "Failed", "")
