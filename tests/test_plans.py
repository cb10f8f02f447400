"""Physical plans: filters reach the scan, no row-at-a-time Python, pre-aggregation before shuffles."""

from pyspark.sql import functions as F

from colcensus.operators import uploads as U
from colcensus.operators import words as W
from colcensus.plans import device_jobs, job_tracking
from colcensus.sources.tables import read_table
from colcensus.sources.uploads import text_lines


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_is_jvm_only_and_pre_aggregates(spark, sf001):
    uploads, lines = read_table(spark, sf001, "uploads"), read_table(spark, sf001, "upload_lines")
    plan = _plan(U.profile_uploads(uploads, lines))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_count" in plan
    assert "SortAggregate" not in plan


def test_word_count_plan(spark, sf001):
    uploads, lines = read_table(spark, sf001, "uploads"), read_table(spark, sf001, "upload_lines")
    plan = _plan(W.word_count(text_lines(uploads, lines)))
    assert "Python" not in plan and "partial_count" in plan


def test_single_upload_reads_push_filters(spark, sf001):
    lines = read_table(spark, sf001, "upload_lines").where(F.col("upload_id") == 1)
    assert "PushedFilters: [IsNotNull(upload_id), EqualTo(upload_id,1)]" in _plan(lines)


def test_column_pruning_on_typed_profiles(spark, sf001):
    plan = _plan(device_jobs.device_rows_report(spark, sf001))
    assert "anon_c1" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_keeps_local_limit(spark, sf001):
    counts = W.word_count(text_lines(read_table(spark, sf001, "uploads"),
                                     read_table(spark, sf001, "upload_lines")))
    assert "WindowGroupLimit" in _plan(W.top_words(counts))


def test_status_report_has_no_python(spark, sf001):
    plan = _plan(job_tracking.job_status_report(spark, sf001))
    assert "Python" not in plan
