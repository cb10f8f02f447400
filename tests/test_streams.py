"""Streaming jobs survive stops: a second run over more files resumes without double counting."""

from pyspark.sql import functions as F

from colcensus.comparing import diff_rows
from colcensus.operators import jobs as J
from colcensus.operators import uploads as U
from colcensus.operators import words as W
from colcensus.sinks.keyed_store import KeyedStore
from colcensus.sources.uploads import text_lines
from colcensus.streaming import job_streams, upload_streams
from tests.conftest import make_tables


def _append(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_word_count_stream_resumes_after_stop(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    # Made-up text lines; the first line of upload 1 (least line_no) carries a BOM
    # and arrives last.
    rows = [(1, 5, "b a"), (1, 9, "a  a\r"), (2, 1, "x"), (1, 2, "\ufeffa b")]
    uploads, lines = make_tables(spark, [(1, "n.txt"), (2, "m.md"), (3, "skip.csv")], rows)
    _append(lines.where(F.col("line_no") > 4), src)
    upload_streams.stream_word_count(spark, uploads, src, out)
    _append(lines.where(F.col("line_no") <= 4), src)
    got = upload_streams.stream_word_count(spark, uploads, src, out).collect()
    # A third run with no new input changes nothing.
    again = upload_streams.stream_word_count(spark, uploads, src, out).collect()
    expected = W.word_count(text_lines(uploads, lines)).collect()
    assert diff_rows(got, expected) == ""
    assert diff_rows(again, expected) == ""


def test_upsert_job_records_handles_late_and_repeated_writes(spark, tmp_path, sf0001):
    writes = spark.read.parquet(f"{sf0001}/record_writes.parquet")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    newest_first = writes.orderBy(F.col("version").desc())
    _append(newest_first.where(F.col("version") >= 2), src)
    job_streams.upsert_job_records(spark, src, out)
    _append(writes.where(F.col("version") < 2), src)
    _append(writes.where(F.col("version") == 2), src)  # a replayed delivery
    got = job_streams.upsert_job_records(spark, src, out).collect()
    assert diff_rows(got, J.job_documents(writes).collect()) == ""


def test_task_state_stream_equals_batch(spark, tmp_path, sf0001):
    events = spark.read.parquet(f"{sf0001}/task_events.parquet")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _append(events.where(F.col("event_type").isin("task-succeeded", "task-failed")), src)
    _append(events, src)
    got = job_streams.stream_task_state(spark, src, out).collect()
    assert diff_rows(got, J.task_run_state(events).collect()) == ""


def test_upload_profile_stream_resumes_and_keeps_lines_out_of_memory(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    # Made-up lines; the headers of uploads 1 and 3 arrive last, and upload 2 has a short line.
    rows = [(1, 5, "1,x"), (1, 6, "1,x"), (1, 7, "2,x\r"), (2, 1, "a,b"), (2, 2, "1"), (3, 4, "5"),
            (1, 1, "\ufeffa,b"), (1, 2, "1,x"), (1, 3, "a,b"), (3, 1, "a,b,c"), (4, 1, "n")]
    uploads, lines = make_tables(spark, [(1, "a.csv"), (2, "b.csv"), (3, "c.CSV"), (4, "d.txt"), (5, "e.csv")], rows)
    late = F.col("line_no").isin(1, 2, 3) & (F.col("upload_id") != 2)
    failed = KeyedStore(spark, f"{out}/failed", "upload_id")
    _append(lines.where(~late), src)
    upload_streams.stream_upload_profiles(spark, uploads, src, out)
    assert [r.upload_id for r in failed.read_all().collect()] == [2]
    _append(lines.where(late), src)
    got = upload_streams.stream_upload_profiles(spark, uploads, src, out).collect()
    assert sorted(r.upload_id for r in failed.read_all().collect()) == [2, 3]
    assert len(got) == 2 and diff_rows(got, U.profile_uploads(uploads, lines).collect()) == ""
    assert not (tmp_path / "out" / "checkpoint" / "state").exists()  # Spark would hold all lines of it in memory
