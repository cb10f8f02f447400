"""Where jobs write their tables: a fresh folder per run under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colcensus.session import work_dir


def write_table(df: DataFrame, path: str, sort_by=(), partition_by=()) -> None:
    """Write ``df`` as Parquet, rows sorted within each file by ``sort_by`` for pruning on read."""
    w = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = w.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, sort_by=(),
                     partition_by=()) -> DataFrame:
    """Write ``df`` as Parquet and return the written table; this also cuts the lineage."""
    write_table(df, path, sort_by, partition_by)
    return spark.read.parquet(path).select(*df.columns)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return work_dir(spark, job)


def upload_side_tables(spark: SparkSession, uploads: DataFrame, lines: DataFrame, out: str,
                       firsts: bool = False, headers: bool = False, first_lines: bool = False):
    """Write the one-row-per-upload tables a job joins to the lines, and read them back.

    ``firsts`` (least line number per upload) comes from two narrow columns;
    ``headers`` (cleaned first line of each delimited upload) and ``first_lines``
    (raw first line of every upload) from one pass that picks the first lines. Written once, each is scanned once however often the
    job uses it, and Spark knows its real size: it broadcasts the table when it
    is under the broadcast threshold and otherwise sort-merges, with adaptive
    execution splitting the partitions of very large uploads.
    """
    from colcensus.sources.uploads import first_line_numbers, select_uploads, upload_headers
    from colcensus.sources.uploads import first_lines as pick_first_lines

    result = []
    if firsts:
        result.append(write_and_reload(spark, first_line_numbers(lines), f"{out}/firsts",
                                       sort_by=("upload_id",)))
    if headers:
        result.append(write_and_reload(
            spark, upload_headers(select_uploads(uploads, lines, delimited=True)),
            f"{out}/headers", sort_by=("upload_id",)))
    if first_lines:
        result.append(write_and_reload(spark, pick_first_lines(lines), f"{out}/first_lines",
                                       sort_by=("upload_id",)))
    return result[0] if len(result) == 1 else tuple(result)
