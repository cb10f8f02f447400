"""Column helpers on odd inputs built here."""

import pytest
from pyspark.sql import functions as F

from colcensus.functions import fields, urls


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("path,route", [
    ("/", "/"),
    ("//", "/"),
    ("/statistics/", "/statistics"),
    ("/statistics?x=1", "/statistics"),
    ("/statistics/0D1E2F30-aaaa-bbbb-cccc-1234567890ab/status/", "/statistics/<id>/status"),
    ("/wordcount/0d1e2f30-aaaa-bbbb-cccc-1234567890ab", "/wordcount/<id>"),
    ("/x/0d1e2f30-aaaa-bbbb-cccc-1234567890abz/status", "/x/0d1e2f30-aaaa-bbbb-cccc-1234567890abz/status"),
    ("/upload/sign_s3?file_name=a.csv", "/upload/sign_s3"),
])
def test_route_of(spark, path, route):
    assert _one(spark, urls.route_of, path) == route


@pytest.mark.parametrize("path,kind,job", [
    ("/statistics/ABC-1/status", "statistics", "abc-1"),
    ("/wordcount/abc/status/?x=1", "wordcount", "abc"),
    ("/statistics//status", None, None),
    ("/statistics/a/b/status", None, None),
    ("/statistics/abc/status/extra", None, None),
])
def test_poll_paths(spark, path, kind, job):
    assert _one(spark, urls.poll_kind, path) == kind
    assert _one(spark, urls.poll_job_id, path) == job


def test_query_params(spark):
    path = "/upload/sign_s3?file_type=text%2Fcsv&file_name=na%C3%AFve+file.TXT&file_name=second"
    assert _one(spark, lambda c: urls.query_param(c, "file_name"), path) == "naïve file.TXT"
    assert _one(spark, lambda c: urls.query_param(c, "file_type"), path) == "text/csv"
    assert _one(spark, lambda c: urls.query_param(c, "missing"), path) is None
    assert _one(spark, lambda c: urls.query_param(c, "file_name"), "/upload/sign_s3?file_name") == ""
    assert _one(spark, lambda c: urls.query_param(c, "file_name"), "/upload/sign_s3") is None
    assert _one(spark, lambda c: urls.query_param(c, "file_name"), "/upload/sign_s3?file_name=100%zz") == "100%zz"


@pytest.mark.parametrize("name,ext", [("a.CSV", "csv"), ("a.", ""), ("noext", None), ("x.tar.GZ", "gz"),
                                      ("Ü.ÄB", "Äb")])
def test_extension(spark, name, ext):
    assert _one(spark, urls.extension, name) == ext


def test_url_parts(spark):
    rows = spark.createDataFrame([("s3n://bucket/a+b%2Bc.csv",), ("HTTPS://bkt.storage.example/k%C3%BC",),
                                  ("ftp://host/x",)], "url string")
    got = rows.select(urls.url_scheme("url"), urls.url_bucket("url"), urls.s3a_path("url")).collect()
    assert [tuple(r) for r in got] == [
        ("s3n", "bucket", "s3a://bucket/a+b%2Bc.csv"),
        ("https", "bkt", "s3a://bkt/k%C3%BC"),
        ("ftp", None, None)]
    assert _one(spark, urls.percent_decode, "a+b%2Bc.csv") == "a b+c.csv"


def test_fields_and_markers(spark):
    df = spark.createDataFrame([("a,,b,",), ("",), ("x",)], "v string")
    assert [r.f for r in df.select(fields.split_fields("v").alias("f")).collect()] == \
        [["a", "", "b", ""], [""], ["x"]]
    assert _one(spark, lambda c: fields.field(fields.split_fields(c), 5), "a,b") is None
    vals = [None, "", "-1", "h-10", "x-1y", "h_1", "-2"]
    m = spark.createDataFrame([(v,) for v in vals], "v string").select(
        fields.is_missing("v").alias("c"), fields.is_missing("v", match="equals").alias("e")).collect()
    assert [r.c for r in m] == [True, False, True, True, True, False, False]
    assert [r.e for r in m] == [True, False, True, False, False, False, False]


def test_cr_and_bom(spark):
    df = spark.createDataFrame([("\ufeffa\r\r",), ("\r",), ("b",)], "v string")
    got = [r.v for r in df.select(fields.strip_bom(fields.strip_trailing_cr("v")).alias("v")).collect()]
    assert got == ["a\r", "", "b"]
