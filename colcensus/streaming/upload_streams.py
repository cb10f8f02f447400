"""Upload streams: word counts and profiles kept current as lines or uploads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colcensus.functions.fields import split_fields, strip_bom, strip_trailing_cr
from colcensus.functions.text import split_tokens
from colcensus.operators import uploads as U
from colcensus.session import materialise
from colcensus.sinks.keyed_store import KeyedStore
from colcensus.sources.uploads import is_delimited_name, upload_headers
from colcensus.streaming.runner import keyed_sink, parquet_stream, run_until_caught_up

BOM = "\ufeff"


def stream_word_count(spark: SparkSession, uploads: DataFrame, lines_source: str, out_dir: str,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Word counts per text upload from a stream of lines arriving in any order.

    Whether a line is its upload's first (and so loses a byte-order mark) is only
    known once every line is in, so the state counts raw tokens and also keeps,
    per upload, the first token of the least line number seen so far (under the
    NULL word). Reading applies that one correction: the first line's leading
    token is counted without its mark.
    """
    text_ids = uploads.where(~is_delimited_name("object_name")).select("upload_id")
    lines = parquet_stream(spark, lines_source, max_files_per_trigger).join(text_ids, "upload_id")
    cleaned = lines.select("upload_id", "line_no", strip_trailing_cr("value").alias("value"))
    tokens = cleaned.select("upload_id", "line_no",
                            F.posexplode(split_tokens("value")).alias("token_pos", "word"))
    firsts = tokens.where(F.col("token_pos") == 0).select(
        "upload_id", F.lit(None).cast("string").alias("word"), "line_no",
        F.col("word").alias("lead"), F.lit(0).cast("long").alias("n"))
    counted = tokens.select("upload_id", "word", F.lit(None).cast("long").alias("line_no"),
                            F.lit(None).cast("string").alias("lead"), F.lit(1).cast("long").alias("n"))
    state = firsts.unionByName(counted).groupBy("upload_id", "word").agg(
        F.sum("n").alias("cnt"), F.min_by("lead", "line_no").alias("lead"))
    store = KeyedStore(spark, f"{out_dir}/counts", ["upload_id", "word"])
    run_until_caught_up(state, keyed_sink(store), f"{out_dir}/checkpoint")
    return corrected_counts(store.read_all())


def corrected_counts(state: DataFrame) -> DataFrame:
    """Counts with each upload's first token counted without a leading byte-order mark."""
    leads = state.where(F.col("word").isNull() & F.col("lead").startswith(BOM)).select(
        "upload_id", F.col("lead").alias("raw"),
        strip_bom(F.col("lead")).alias("fixed"))
    counts = state.where(F.col("word").isNotNull()).select("upload_id", "word", "cnt")
    minus = leads.select("upload_id", F.col("raw").alias("word"), F.lit(-1).cast("long").alias("cnt"))
    plus = leads.select("upload_id", F.col("fixed").alias("word"), F.lit(1).cast("long").alias("cnt"))
    return counts.unionByName(minus).unionByName(plus).groupBy("upload_id", "word").agg(
        F.sum("cnt").alias("cnt")).where(F.col("cnt") > 0)


def stream_upload_profiles(spark: SparkSession, uploads: DataFrame, lines_source: str,
                           out_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Profiles of delimited uploads kept current while their lines arrive in any order.

    Each batch adds its distinct raw lines, with their copies and least line
    number, to the state, and for each of its uploads the first line and the least
    number of fields in a line. What is already there is not written or counted
    again, and no line stays in memory. The profile is the batch profile over that
    state, so the final result equals the batch profile once every line is in.
    After each batch, uploads that already hold a data line shorter than their
    current header are recorded as failed.
    """
    ids = uploads.where(is_delimited_name("object_name")).select("upload_id")
    lines = parquet_stream(spark, lines_source, max_files_per_trigger).join(ids, "upload_id")
    store = KeyedStore(spark, f"{out_dir}/lines", ["upload_id", "value", "batch"])
    headers = KeyedStore(spark, f"{out_dir}/headers", ["upload_id", "batch"])
    failed = KeyedStore(spark, f"{out_dir}/failed", "upload_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long")
        distinct_lines = batch.groupBy("upload_id", "value").agg(
            F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("line_no")).withColumn("batch", number)
        new = store.read_generation(store.write(distinct_lines, batch_id=batch_id))
        n_fields = F.when(F.col("value").isNotNull(), F.size(split_fields("value")))
        least = new.groupBy("upload_id").agg(F.min(n_fields).alias("least_width"))
        touched = headers.read_generation(headers.write(
            upload_headers(new).join(least, "upload_id").withColumn("batch", number), batch_id=batch_id))
        # A line with fewer fields than the header differs from it, so it is a data line.
        short = current_headers(headers.read_keys(touched, on=["upload_id"])).where("least_width < width")
        failed.write(short.select("upload_id", F.lit("short data line").alias("reason")), batch_id=batch_id)

    run_until_caught_up(lines, write, f"{out_dir}/checkpoint", output_mode="append")
    current = materialise(current_headers(headers.read_all()), "stream_headers")
    return U.profile_uploads(uploads, expand_copies(store.read_written()), current)


def current_headers(seen: DataFrame) -> DataFrame:
    """Each upload's header and least number of fields, from those of every batch."""
    header = F.struct("header", "header_fields", "width")
    return seen.groupBy("upload_id").agg(
        F.min_by(header, "first_line_no").alias("first"), F.min("first_line_no").alias("first_line_no"),
        F.min("least_width").alias("least_width")).select("upload_id", "first_line_no", "first.*", "least_width")


def expand_copies(distinct_lines: DataFrame) -> DataFrame:
    """Distinct lines back to ``upload_id, line_no, value`` rows, one per copy.

    Copies after the first get line numbers after every real one; only the least
    line number of each upload matters to the profile, and it is kept.
    """
    return distinct_lines.select(
        "upload_id", "value", "line_no",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")).select(
        "upload_id",
        F.when(F.col("copy") == 0, F.col("line_no"))
        .otherwise(F.lit(1 << 62) + F.col("copy")).alias("line_no"),
        "value")


def incremental_upload_profiles(spark: SparkSession, uploads_source: str, lines: DataFrame,
                                out_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Keep the profile table current as uploads arrive, each upload profiled once.

    Arriving uploads are a stream; each micro-batch profiles the uploads that the
    ledger does not yet hold (an upload's lines are complete when it arrives),
    then writes their profile rows and their ledger entries - ``profiled`` or the
    failure reason - under the batch's generation. A batch re-run after a stop
    rewrites the same generation, so nothing is lost or repeated. Only the
    lines of the batch's uploads are kept, by a semi-join.
    """
    arrivals = parquet_stream(spark, uploads_source, max_files_per_trigger)
    profiles = KeyedStore(spark, f"{out_dir}/profiles", ["upload_id", "pos"])
    ledger = KeyedStore(spark, f"{out_dir}/ledger", "upload_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(is_delimited_name("object_name")).select("upload_id", "object_name")
        if ledger.has_data():
            new = new.join(ledger.read_all().select("upload_id"), "upload_id", "left_anti")
        new = new.persist()
        batch_lines = lines.join(new.select("upload_id").distinct(), "upload_id", "left_semi")
        status = U.profile_with_status(new, batch_lines).persist()
        try:
            if new.isEmpty():
                return
            prof, fails = U.split_profile(status, new)
            profiles.write(prof, batch_id=batch_id)
            done = new.select("upload_id").join(fails.select("upload_id", "reason"), "upload_id", "left") \
                .select("upload_id", F.coalesce("reason", F.lit("profiled")).alias("status"))
            ledger.write(done, batch_id=batch_id)
        finally:
            status.unpersist()
            new.unpersist()

    run_until_caught_up(arrivals, write, f"{out_dir}/checkpoint")
    if not profiles.has_data():
        return spark.createDataFrame([], "upload_id bigint, pos int, column_name string, "
                                         "n_distinct bigint, total_records bigint")
    return profiles.read_all().select("upload_id", "pos", "column_name", "n_distinct", "total_records")
