"""Readers for raw uploaded files: text lines, headers, delimited and CSV files.

``read_uploaded_files`` turns files into the ``uploads``/``upload_lines`` shape
used by every job, so profiles and word counts run the same on stored files as
on the tables. Paths may be local, HDFS or object-store URIs; the retired
``s3n://`` scheme is read through ``s3a://``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colcensus.functions.fields import split_fields, strip_bom, strip_trailing_cr

_MB_SHIFT = 20
_ROW_BITS = 31


def readable_path(path: str) -> str:
    """``s3n://`` locations read through the ``s3a`` connector; others unchanged."""
    return re.sub(r"^s3n://", "s3a://", path)


def read_lines(spark: SparkSession, path) -> DataFrame:
    """Text as one row per line (``value``), blank lines kept.

    Line ends are ``\\n``, ``\\r\\n`` or ``\\r``; Spark's reader also drops a UTF-8
    byte-order mark at the start of a file.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text([readable_path(p) for p in paths])


def read_numbered_lines(spark: SparkSession, path) -> DataFrame:
    """Lines with their file and a line number increasing within each file.

    Columns ``file_path, line_no, value``. The number combines the byte offset
    of the file split (in MiB, so splits must be at least 1 MiB apart, as with
    any usual ``maxPartitionBytes``) with the row's place in its task, so files
    are numbered in parallel without a sort; numbers are not contiguous.
    """
    raw = read_lines(spark, path).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"))
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    line_no = F.shiftleft(F.shiftright("block_start", _MB_SHIFT), _ROW_BITS) + row
    return raw.select("file_path", line_no.alias("line_no"), "value")


def read_uploaded_files(spark: SparkSession, path):
    """Files as ``(uploads, upload_lines)``: one upload per file, keyed by a hash of its path."""
    lines = read_numbered_lines(spark, path).withColumn("upload_id", F.xxhash64("file_path"))
    uploads = lines.groupBy("upload_id", "file_path").agg(F.count(F.lit(1)).alias("n")).select(
        "upload_id",
        F.element_at(F.split("file_path", "/"), -1).alias("object_name"),
        F.col("file_path").alias("url"))
    return uploads, lines.select("upload_id", "line_no", "value")


def read_header(spark: SparkSession, path, sep: str = ",") -> DataFrame:
    """``pos, name`` of the header: the first line of the first file by name.

    The first line is found with a global ``min_by`` (a partial aggregate), not
    by listing or reading files on the driver. Empty input gives no rows.
    """
    lines = read_numbered_lines(spark, path)
    first = lines.agg(F.min_by("value", F.struct("file_path", "line_no")).alias("h"))
    header = strip_bom(strip_trailing_cr("h"))
    return first.where(F.col("h").isNotNull()).select(
        F.posexplode(split_fields(header, sep)).alias("pos", "name")).withColumn(
        "pos", F.col("pos").cast("int"))


def unique_names(names) -> list:
    """Header names made usable as columns: clashes get their position appended."""
    seen = {}
    for n in names:
        seen[n] = seen.get(n, 0) + 1
    return [n if seen[n] == 1 and n != "" else f"{n}_{i}" for i, n in enumerate(names)]


def read_delimited(spark: SparkSession, path, sep: str = ",", include_header: bool = False,
                   on_ragged: str = "error") -> DataFrame:
    """A delimited file as string columns named by its header, without quote handling.

    Empty fields stay ``''``. Lines equal to the header are dropped unless
    ``include_header``. ``on_ragged="error"`` fails the job on a line with fewer
    fields than the header (blank lines included); ``"null"`` pads with NULL.
    Extra fields are ignored. Only the header line is brought to the driver.
    """
    header_rows = read_header(spark, path, sep).orderBy("pos").collect()
    if not header_rows:
        raise ValueError(f"no header: {path!r} holds no lines")
    names = [r["name"] for r in header_rows]
    header_text = sep.join(names)
    lines = read_lines(spark, path).select(strip_trailing_cr("value").alias("value"))
    if not include_header:
        # The first line may still carry a byte-order mark.
        lines = lines.where(~F.col("value").isin(header_text, "\ufeff" + header_text))
    f = split_fields("value", sep)
    width = len(names)
    if on_ragged == "error":
        lines = lines.where(F.assert_true(
            F.size(f) >= width, F.concat(F.lit("short line: "), F.col("value"))).isNull())
    elif on_ragged != "null":
        raise ValueError("on_ragged must be 'error' or 'null'")
    return lines.select(*[F.get(f, i).alias(n) for i, n in enumerate(unique_names(names))])


def read_csv(spark: SparkSession, path, schema=None, **options) -> DataFrame:
    """Quote-aware CSV with a header line; a doubled quote inside quotes is one quote."""
    opts = {"header": "true", "escape": '"', "mode": "PERMISSIVE"}
    opts.update({k: str(v) for k, v in options.items()})
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.csv([readable_path(p) for p in paths])
