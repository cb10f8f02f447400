"""Uploaded objects and their lines, cleaned and tagged with their file's header.

An upload's lines arrive as ``(upload_id, line_no, value)`` rows. Cleaning drops
one trailing carriage return from every line and one byte-order mark from the
first line (the least ``line_no``) of each upload. Everything else - spaces, case,
Unicode composition, blank lines - is kept exactly.

Per-upload facts (first line number, header) are computed with a grouped
aggregate, which Spark pre-aggregates inside each map task, and joined back to the
lines by upload and a part of the line number (:func:`join_facts`), so a single
upload holding much of the data is joined, and then grouped, in many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colcensus.functions.fields import split_fields, strip_bom, strip_trailing_cr
from colcensus.session import materialise

#: Parts that the lines of every upload are dealt to in joins.
LINE_PARTS = 64

DEVICE_COLUMNS = ("handle", "device_id", "device_type", "device_os", "country")


def is_delimited_name(object_name) -> "F.Column":
    """Delimited uploads are named ``*.csv`` in any case, ignoring surrounding spaces."""
    c = F.col(object_name) if isinstance(object_name, str) else object_name
    return F.lower(F.trim(c)).endswith(".csv")


def upload_kinds(uploads: DataFrame) -> DataFrame:
    """``upload_id`` with ``is_delimited``; text uploads are all the others."""
    return uploads.select("upload_id", is_delimited_name("object_name").alias("is_delimited"))


def join_facts(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Join lines with a table that has at most one row per upload.

    The lines of an upload are dealt to ``LINE_PARTS`` parts and the small table
    is repeated for each, so that no upload meets in one task.
    """
    part = F.pmod("line_no", F.lit(LINE_PARTS))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LINE_PARTS - 1).cast("long")))
    return lines.withColumn("_part", part).join(facts.withColumn("_part", parts), ["upload_id", "_part"]).drop("_part")


def first_line_numbers(lines: DataFrame) -> DataFrame:
    """One row per upload with lines: ``upload_id, first_line_no``."""
    return lines.groupBy("upload_id").agg(F.min("line_no").alias("first_line_no"))


def clean_lines(lines: DataFrame, firsts: DataFrame = None) -> DataFrame:
    """Every line with CR and first-line BOM removed: ``upload_id, line_no, value, is_first``.

    ``firsts`` (``upload_id, first_line_no``, see :func:`first_line_numbers`) may
    be passed in already written, so its real size decides whether it is broadcast.
    """
    if firsts is None:
        firsts = first_line_numbers(lines)
    tagged = join_facts(lines, firsts.select("upload_id", "first_line_no"))
    is_first = F.col("line_no") == F.col("first_line_no")
    return tagged.select(
        "upload_id",
        "line_no",
        strip_bom(strip_trailing_cr("value"), is_first).alias("value"),
        is_first.alias("is_first"),
    )


def select_uploads(uploads: DataFrame, lines: DataFrame, delimited: bool) -> DataFrame:
    wanted = upload_kinds(uploads).where(F.col("is_delimited") == F.lit(delimited))
    return join_facts(lines, wanted.select("upload_id").distinct()).select(*lines.columns)


def text_lines(uploads: DataFrame, lines: DataFrame, firsts: DataFrame = None) -> DataFrame:
    """Cleaned lines of text (not ``*.csv``) uploads."""
    text = upload_kinds(uploads).where(~F.col("is_delimited")).select("upload_id")
    firsts = first_line_numbers(lines) if firsts is None else firsts
    return clean_lines(lines, firsts.join(text, "upload_id", "left_semi"))


def first_lines(lines: DataFrame) -> DataFrame:
    """Each upload's first line: ``upload_id, first_line_no, raw_header``.

    The least line number is a hash aggregate over two narrow columns, written
    once. Only lines up to the greatest of those numbers can be first ones, which
    the scan filters by; a join on ``(upload_id, line_no)`` picks them out.
    """
    firsts = materialise(first_line_numbers(lines), "first_line_numbers")
    lines = lines.where(F.col("line_no") <= F.lit(firsts.agg(F.max("first_line_no")).first()[0]))
    picked = lines.select("upload_id", F.col("line_no").alias("first_line_no"),
                          F.col("value").alias("raw_header"))
    return picked.join(firsts, ["upload_id", "first_line_no"])


def upload_headers(lines: DataFrame) -> DataFrame:
    """One row per upload with lines: its cleaned first line, split on commas.

    Columns ``upload_id, first_line_no, header, header_fields, width``.
    """
    header = strip_bom(strip_trailing_cr("raw_header"))
    return (
        first_lines(lines).select("upload_id", "first_line_no", header.alias("header"))
        .withColumn("header_fields", split_fields("header"))
        .withColumn("width", F.size("header_fields"))
    )


def delimited_lines(uploads: DataFrame, lines: DataFrame, headers: DataFrame = None) -> DataFrame:
    """Cleaned lines of delimited uploads, each tagged with its upload's header.

    Columns: ``upload_id, line_no, value, is_first, is_data, header, header_fields,
    width``. ``is_data`` marks lines that differ from the header text; the first
    line and repeated header lines are not data.
    """
    if headers is None:
        headers = upload_headers(select_uploads(uploads, lines, delimited=True))
    delimited = upload_kinds(uploads).where("is_delimited").select("upload_id")
    tagged = join_facts(lines, headers.join(delimited, "upload_id", "left_semi"))
    is_first = F.col("line_no") == F.col("first_line_no")
    value = strip_bom(strip_trailing_cr("value"), is_first)
    return tagged.select(
        "upload_id",
        "line_no",
        value.alias("value"),
        is_first.alias("is_first"),
        (value != F.col("header")).alias("is_data"),
        "header",
        "header_fields",
        "width",
    )


def is_devices_header(header_fields) -> "F.Column":
    """A devices file: the header's first five names, lower-cased, are the device columns."""
    c = F.col(header_fields) if isinstance(header_fields, str) else header_fields
    first_five = F.slice(F.transform(c, lambda x: F.lower(x)), 1, 5)
    return first_five == F.array(*[F.lit(n) for n in DEVICE_COLUMNS])


def device_upload_lines(uploads: DataFrame, lines: DataFrame, headers: DataFrame = None) -> DataFrame:
    """Cleaned, header-tagged lines of devices uploads only."""
    if headers is not None:
        headers = headers.where(is_devices_header("header_fields"))
    return delimited_lines(uploads, lines, headers).where(is_devices_header("header_fields"))


def line_ranks(lines: DataFrame) -> DataFrame:
    """Each line's 1-based place within its upload in ``line_no`` order.

    A window per upload would sort a whole upload in one task. Instead the lines
    are range-partitioned and sorted on ``(upload_id, line_no)``, each row takes
    its index inside its partition, and a small table of per-(upload, partition)
    counts gives every partition's offset. The numbered rows are written once to
    the shared checkpoint folder, so the indices stay fixed if a task is re-run.
    Columns: ``upload_id, line_no, value, rank``.
    """
    from colcensus.session import materialise

    local_bits = 33  # monotonically_increasing_id puts the partition above bit 33
    ordered = (
        lines.select("upload_id", "line_no", "value")
        .repartitionByRange("upload_id", "line_no")
        .sortWithinPartitions("upload_id", "line_no")
        .withColumn("_mid", F.monotonically_increasing_id())
        .select("upload_id", "line_no", "value",
                F.shiftright("_mid", local_bits).alias("_part"),
                F.col("_mid").bitwiseAND((1 << local_bits) - 1).alias("_idx"))
    )
    ordered = materialise(ordered, "line_ranks")
    from pyspark.sql import Window

    counts = ordered.groupBy("upload_id", "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy("upload_id").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return ordered.join(offsets, ["upload_id", "_part"]).select(
        "upload_id", "line_no", "value",
        (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).alias("rank"))
