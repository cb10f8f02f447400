"""Profiles, headers and validation of uploaded delimited files.

All functions take the ``uploads`` and ``upload_lines`` tables (or the tagged
lines of :mod:`colcensus.sources.uploads`) and return lazy DataFrames.

The profile counts distinct values per (upload, column) by exploding each data
line into ``(upload_id, pos, value)`` cells and aggregating; Spark first removes
duplicates inside each map task and shuffles on the full cell key, so a very large
upload is spread over many tasks. Row counts and short-line detection come from
the same aggregate: every line has a field 0, and a line shorter than the header
lacks the last header position, so ``count(pos 0) - count(pos w-1)`` is the
number of short lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colcensus.functions.csvparse import parse_csv_line
from colcensus.functions.fields import split_fields, strip_bom, strip_trailing_cr
from colcensus.sources.uploads import (
    clean_lines,
    delimited_lines,
    first_lines,
    is_delimited_name,
    line_ranks,
    upload_headers,
    select_uploads,
)


def header_columns(headers: DataFrame) -> DataFrame:
    """``upload_id, pos, name`` for every header field, repeated names kept."""
    return headers.select("upload_id", F.posexplode("header_fields").alias("pos", "name")) \
        .withColumn("pos", F.col("pos").cast("int"))


def delimited_headers(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per delimited upload with lines: ``upload_id, header, header_fields, width``."""
    return upload_headers(select_uploads(uploads, lines, delimited=True))


def _cell_counts(tagged: DataFrame, lenient: bool) -> DataFrame:
    """Per (upload, header position): distinct values and number of lines having it."""
    data = tagged.where("is_data")
    fields = split_fields("value")
    if lenient:
        # Pad short lines with NULL up to the header width.
        cells = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.get(fields, i))
    else:
        cells = F.slice(fields, 1, F.col("width"))
    exploded = data.select("upload_id", F.posexplode(cells).alias("pos", "v"))
    n_distinct = F.count_distinct("v")
    if lenient:
        n_distinct = n_distinct + F.max(F.col("v").isNull().cast("long"))
    return exploded.groupBy("upload_id", "pos").agg(
        n_distinct.alias("n_distinct"), F.count(F.lit(1)).alias("n_lines"))


def _profile_with_status(tagged: DataFrame, headers: DataFrame, lenient: bool) -> DataFrame:
    counts = _cell_counts(tagged, lenient)
    hdr = header_columns(headers)
    joined = hdr.join(counts, ["upload_id", "pos"], "left").select(
        "upload_id", "pos", F.col("name").alias("column_name"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
    )
    per_upload = Window.partitionBy("upload_id")
    return (
        joined.withColumn("total_records", F.max("n_lines").over(per_upload))
        .withColumn("n_short", F.col("total_records") - F.min("n_lines").over(per_upload))
    )


def _profile_parts(uploads: DataFrame, lines: DataFrame, lenient: bool, headers=None):
    """Profile rows of every delimited upload with lines, with ``n_lines`` and ``n_short``.

    ``headers`` (from :func:`delimited_headers`) may be passed in already
    materialised; it is used twice, for the lines and for the header positions.
    """
    if headers is None:
        headers = upload_headers(select_uploads(uploads, lines, delimited=True))
    tagged = delimited_lines(uploads, lines, headers)
    return _profile_with_status(tagged, headers, lenient)


def profile_with_status(uploads: DataFrame, lines: DataFrame, headers=None) -> DataFrame:
    """The strict profile before failed uploads are dropped.

    Columns ``upload_id, pos, column_name, n_distinct, n_lines, total_records,
    n_short``; an upload fails when its ``n_short`` (data lines shorter than the
    header) is above 0. Jobs that need both the profile and the failures
    compute this once and split it with :func:`split_profile`.
    """
    return _profile_parts(uploads, lines, lenient=False, headers=headers)


def split_profile(status: DataFrame, uploads: DataFrame, headers_seen: DataFrame = None):
    """``(profile, failures)`` from :func:`profile_with_status` rows.

    Delimited uploads without any profile row have no lines and fail as such.
    """
    profile = status.where(F.col("n_short") == 0).select(
        "upload_id", "pos", "column_name", "n_distinct", "total_records")
    short = status.where(F.col("n_short") > 0).groupBy("upload_id").agg(
        F.max("n_short").alias("n_short_lines")).select(
        "upload_id", F.lit("short data line").alias("reason"), "n_short_lines")
    delimited = uploads.where(is_delimited_name("object_name")).select("upload_id")
    seen = status.select("upload_id") if headers_seen is None else headers_seen
    empty = delimited.join(seen, "upload_id", "left_anti").select(
        "upload_id", F.lit("no lines").alias("reason"), F.lit(0).cast("long").alias("n_short_lines"))
    return profile, short.unionByName(empty)


def profile_uploads(uploads: DataFrame, lines: DataFrame, headers=None) -> DataFrame:
    """Row count and exact distinct values per header column of every delimited upload.

    An upload fails - and gives no rows - when it has no lines or any data line
    has fewer fields than its header; fields past the header width are ignored.
    Lines equal to the header are not data. Values are raw strings, ``''`` included.
    """
    prof = _profile_parts(uploads, lines, lenient=False, headers=headers)
    return prof.where(F.col("n_short") == 0).select(
        "upload_id", "pos", "column_name", "n_distinct", "total_records")


def profile_failures(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Delimited uploads the profile rejects: ``upload_id, reason, n_short_lines``."""
    return split_profile(profile_with_status(uploads, lines), uploads)[1]


def profile_uploads_lenient(uploads: DataFrame, lines: DataFrame, headers=None) -> DataFrame:
    """As :func:`profile_uploads`, but short lines are padded with NULL instead of failing.

    NULL then counts as one distinct value at the positions some line lacks.
    """
    prof = _profile_parts(uploads, lines, lenient=True, headers=headers)
    return prof.select("upload_id", "pos", "column_name", "n_distinct", "total_records")


def approx_upload_profile(uploads: DataFrame, lines: DataFrame, rsd: float = 0.01,
                          headers=None) -> DataFrame:
    """Approximate distinct values per column of each delimited upload, in one aggregate.

    HyperLogLog++ sketches are merged per (upload, position), so no shuffle on the
    cell values is needed. Uploads and failures follow :func:`profile_uploads`.
    """
    if headers is None:
        headers = upload_headers(select_uploads(uploads, lines, delimited=True))
    data = delimited_lines(uploads, lines, headers).where("is_data")
    cells = data.select("upload_id", F.posexplode(F.slice(split_fields("value"), 1, F.col("width")))
                        .alias("pos", "v"))
    counts = cells.groupBy("upload_id", "pos").agg(
        F.approx_count_distinct("v", rsd).alias("n_distinct_approx"),
        F.count(F.lit(1)).alias("n_lines"))
    hdr = header_columns(headers)
    joined = hdr.join(counts, ["upload_id", "pos"], "left").select(
        "upload_id", "pos", F.col("name").alias("column_name"),
        F.coalesce("n_distinct_approx", F.lit(0)).cast("long").alias("n_distinct_approx"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))
    per_upload = Window.partitionBy("upload_id")
    return (
        joined.withColumn("total_records", F.max("n_lines").over(per_upload))
        .withColumn("_least", F.min("n_lines").over(per_upload))
        .where(F.col("_least") == F.col("total_records"))
        .select("upload_id", "pos", "column_name", "n_distinct_approx", "total_records")
    )


def profile_result_json(profile: DataFrame) -> DataFrame:
    """Render each upload's profile as one JSON object, as the statistics job publishes it.

    ``total_records`` is set first, then each column name in header order, so a
    later duplicate name - or a column named ``total_records`` - overwrites the
    earlier value. Keys are emitted in code-point order.
    """
    # Every profile row yields its own entry and the upload's row count at
    # position -1, so the profile is read in one branch (a second branch would
    # compute the whole profile again).
    pairs = F.array(
        F.struct(F.lit("total_records").alias("key"), F.col("total_records").alias("value"),
                 F.lit(-1).alias("pos")),
        F.struct(F.col("column_name").alias("key"), F.col("n_distinct").alias("value"),
                 F.col("pos").alias("pos")),
    )
    entries = profile.select("upload_id", F.inline(pairs)).groupBy("upload_id", "key").agg(
        F.max_by("value", "pos").alias("value"))
    return entries.groupBy("upload_id").agg(
        F.to_json(F.map_from_entries(F.sort_array(F.collect_list(F.struct("key", "value")))))
        .alias("result"))


def split_line_fields(uploads: DataFrame, lines: DataFrame, firsts: DataFrame = None) -> DataFrame:
    """Every cleaned line of delimited uploads split on commas: count, first and last field."""
    cl = clean_lines(select_uploads(uploads, lines, delimited=True), firsts)
    f = split_fields("value")
    return cl.select(
        "upload_id", "line_no", F.size(f).alias("n_fields"),
        F.get(f, 0).alias("first_field"), F.element_at(f, -1).alias("last_field"))


def delimited_cells(uploads: DataFrame, lines: DataFrame, headers: DataFrame = None) -> DataFrame:
    """The plain delimited reader as cells: one row per (upload, data line, position).

    Naive comma split, no quote handling; positions at or past the header width
    are dropped and short lines simply give fewer cells.
    """
    tagged = delimited_lines(uploads, lines, headers).where("is_data")
    cells = tagged.select(
        "upload_id", "line_no", "header_fields",
        F.posexplode(F.slice(split_fields("value"), 1, F.col("width"))).alias("pos", "value"))
    return cells.select(
        "upload_id", "line_no", F.col("pos").cast("int").alias("pos"),
        F.get("header_fields", F.col("pos")).alias("column_name"), "value")


def ragged_lines(uploads: DataFrame, lines: DataFrame, headers: DataFrame = None) -> DataFrame:
    """Data lines whose comma-split field count differs from the header width."""
    tagged = delimited_lines(uploads, lines, headers).where("is_data")
    n = F.size(split_fields("value"))
    return tagged.where(n != F.col("width")).select(
        "upload_id", "line_no", n.cast("int").alias("n_fields"),
        F.col("width").cast("int").alias("header_width"),
        F.when(n < F.col("width"), "short").otherwise("long").alias("kind"), "value")


def header_name_clashes(headers: DataFrame) -> DataFrame:
    """Header names used at several positions, or equal to ``total_records``."""
    cols = header_columns(headers)
    return (
        cols.groupBy("upload_id", "name")
        .agg(F.count(F.lit(1)).cast("int").alias("n_positions"),
             F.sort_array(F.collect_list("pos")).alias("positions"))
        .withColumn("collides_with_count", F.col("name") == F.lit("total_records"))
        .where((F.col("n_positions") >= 2) | F.col("collides_with_count"))
    )


def upload_header_variants(uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct header lines across delimited uploads and how many uploads use each."""
    h = headers.join(uploads.select("upload_id", "uploaded_at"), "upload_id")
    return h.groupBy("header").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.first("width").cast("int").alias("width"),
        F.min("uploaded_at").alias("first_seen"),
        F.min("upload_id").alias("example_upload_id"))


def upload_validation(uploads: DataFrame, lines: DataFrame, firsts: DataFrame = None) -> DataFrame:
    """One validation row per upload: emptiness, BOM, CRLF, blank, short and long lines.

    ``firsts`` is :func:`colcensus.sources.uploads.first_lines` of ``lines``, if
    already written.
    """
    kinds = uploads.select("upload_id", is_delimited_name("object_name").alias("is_delimited"))
    if firsts is None:
        firsts = first_lines(lines)
    tagged = lines.join(firsts, "upload_id")
    is_first = F.col("line_no") == F.col("first_line_no")
    value = strip_bom(strip_trailing_cr("value"), is_first)
    header = strip_bom(strip_trailing_cr("raw_header"))
    width = F.size(split_fields(header))
    n_fields = F.size(split_fields(value))
    is_data = value != header
    per_line = tagged.select(
        "upload_id",
        (is_first & F.col("value").startswith("\ufeff")).alias("bom"),
        F.col("value").endswith("\r").alias("crlf"),
        (value == "").alias("blank"),
        F.length(value).alias("chars"),
        width.alias("width"),
        (is_data & (n_fields < width)).alias("short"),
        (is_data & (n_fields > width)).alias("long"),
    )
    stats = per_line.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.col("bom").cast("int")).alias("bom"),
        F.count_if("crlf").alias("n_crlf"),
        F.count_if("blank").alias("n_blank"),
        F.max("chars").cast("int").alias("max_line_chars"),
        F.first("width").cast("int").alias("width"),
        F.count_if("short").alias("n_short"),
        F.count_if("long").alias("n_long"),
    )
    j = kinds.join(stats, "upload_id", "left")
    has_lines = F.col("n_lines").isNotNull()
    delimited_with_lines = F.col("is_delimited") & has_lines
    n_short = F.when(delimited_with_lines, F.col("n_short"))
    return j.select(
        "upload_id", "is_delimited",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.col("bom") == 1, F.lit(False)).alias("has_bom"),
        F.coalesce("n_crlf", F.lit(0)).alias("n_crlf"),
        F.coalesce("n_blank", F.lit(0)).alias("n_blank"),
        "max_line_chars",
        F.when(delimited_with_lines, F.col("width")).alias("header_width"),
        n_short.alias("n_short"),
        F.when(delimited_with_lines, F.col("n_long")).alias("n_long"),
        F.when(~has_lines, "empty").when(F.coalesce(n_short, F.lit(0)) > 0, "ragged")
        .otherwise("ok").alias("status"),
    )


def duplicate_lines(lines: DataFrame, firsts: DataFrame = None) -> DataFrame:
    """Lines repeated within an upload, with how often and where they first and last occur."""
    cl = clean_lines(lines, firsts)
    return (
        cl.groupBy("upload_id", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no"),
             F.max("line_no").alias("last_line_no"))
        .where(F.col("n") >= 2)
    )


def content_fingerprints(ranked: DataFrame) -> DataFrame:
    """Per upload, an order-sensitive fingerprint of its line sequence.

    Each line contributes two independent 64-bit hashes of (rank, value), where
    rank is the line's place in ``line_no`` order (see
    :func:`colcensus.sources.uploads.line_ranks`); summing them is associative, so
    the fingerprint is a partial aggregate.
    """
    return ranked.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.xxhash64("rank", "value").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("value", "rank").cast("decimal(38,0)")).alias("h2"),
    )


def duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Uploads with identical line sequences, grouped under their least upload id.

    Candidate groups share (line count, two sequence hashes); candidates are then
    confirmed line by line against the group's least member, so a hash collision
    can never merge different contents.
    """
    ranked = line_ranks(lines)
    fp = content_fingerprints(ranked)
    w = Window.partitionBy("n_lines", "h1", "h2")
    cand = fp.withColumn("anchor", F.min("upload_id").over(w)) \
        .withColumn("n_cand", F.count(F.lit(1)).over(w)).where(F.col("n_cand") >= 2)
    member = ranked.join(cand.select("upload_id", "anchor"), "upload_id")
    anchor_lines = ranked.select(F.col("upload_id").alias("anchor"), "rank",
                                 F.col("value").alias("anchor_value"))
    mismatched = member.join(anchor_lines, ["anchor", "rank"], "left") \
        .where(~F.col("value").eqNullSafe(F.col("anchor_value"))) \
        .select("upload_id").distinct()
    confirmed = cand.join(mismatched, "upload_id", "left_anti")
    w2 = Window.partitionBy("anchor")
    return (
        confirmed.withColumn("n_uploads", F.count(F.lit(1)).over(w2))
        .where(F.col("n_uploads") >= 2)
        .select("upload_id", F.col("anchor").alias("group_id"), "n_uploads", "n_lines")
    )


def upload_versions(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Re-uploads under the same object name: version number, line count and change."""
    counts = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n"))
    u = uploads.select("object_name", "upload_id", "uploaded_at").join(counts, "upload_id", "left") \
        .withColumn("n_lines", F.coalesce("n", F.lit(0)).cast("long"))
    by_name = Window.partitionBy("object_name")
    ordered = by_name.orderBy("uploaded_at", "upload_id")
    return (
        u.withColumn("n_versions", F.count(F.lit(1)).over(by_name))
        .where(F.col("n_versions") >= 2)
        .select(
            "object_name", "upload_id",
            F.row_number().over(ordered).cast("int").alias("version"),
            "uploaded_at", "n_lines",
            F.lag("upload_id").over(ordered).alias("prev_upload_id"),
            (F.col("n_lines") - F.lag("n_lines").over(ordered)).alias("line_delta"),
        )
    )


def csv_parsed_lines(uploads: DataFrame, lines: DataFrame, firsts: DataFrame = None) -> DataFrame:
    """Cleaned lines of delimited uploads parsed as quote-aware CSV.

    Columns ``upload_id, line_no, value, is_first, fields`` where ``fields`` is NULL
    for a rejected line.
    """
    cl = clean_lines(select_uploads(uploads, lines, delimited=True), firsts)
    return cl.withColumn("fields", parse_csv_line("value"))


def extract_csv_cells(parsed: DataFrame) -> DataFrame:
    """Quote-aware cells: one row per (upload, kept line, header position).

    Column names come from the parsed first line; blank lines and lines equal to
    the first line are skipped; a missing field is NULL and extra fields are
    dropped. Uploads whose first line is rejected give nothing.
    """
    head = parsed.where("is_first").where(F.col("fields").isNotNull()).select(
        "upload_id", F.col("value").alias("header"), F.col("fields").alias("names"))
    body = parsed.where(~F.col("is_first") & (F.col("value") != "") & F.col("fields").isNotNull())
    kept = body.join(head, "upload_id").where(F.col("value") != F.col("header"))
    cells = kept.select(
        "upload_id", "line_no", "fields", "names",
        F.posexplode(F.sequence(F.lit(0), F.size("names") - 1)).alias("i", "pos"))
    return cells.select(
        "upload_id", "line_no", F.col("pos").cast("int").alias("pos"),
        F.get("names", F.col("pos")).alias("column_name"),
        F.get("fields", F.col("pos")).alias("value"))


def csv_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines the CSV rules reject: unclosed quotes or text after a closing quote."""
    return parsed.where(F.col("fields").isNull() & (F.col("value") != "")).select(
        "upload_id", "line_no", "value")


def quote_split_mismatch(uploads: DataFrame, lines: DataFrame, headers: DataFrame = None) -> DataFrame:
    """Data lines where naive comma splitting and CSV parsing disagree, or CSV rejects."""
    tagged = delimited_lines(uploads, lines, headers).where("is_data").where(F.col("value") != "")
    naive = split_fields("value")
    parsed = parse_csv_line("value")
    t = tagged.select("upload_id", "line_no", "value", naive.alias("naive"), parsed.alias("parsed"))
    differ = F.col("parsed").isNull() | (F.col("naive") != F.col("parsed"))
    return t.where(differ).select(
        "upload_id", "line_no", F.size("naive").cast("int").alias("n_naive"),
        F.when(F.col("parsed").isNotNull(), F.size("parsed")).cast("int").alias("n_parsed"), "value")


def upload_profile_drift(versions: DataFrame, profile: DataFrame) -> DataFrame:
    """How each column's profile changed from one version of a re-uploaded file to the next.

    ``versions`` is :func:`upload_versions`, ``profile`` is :func:`profile_uploads`.
    One row per (upload, header position) of every version that has a previous
    version and profiles: its counts beside those at the same position of the
    previous version (NULL when that version failed or is narrower).
    """
    cur = versions.where(F.col("prev_upload_id").isNotNull()).select(
        "object_name", "upload_id", "version", "prev_upload_id").join(profile, "upload_id")
    prev = profile.select(
        F.col("upload_id").alias("prev_upload_id"), "pos",
        F.col("column_name").alias("prev_column_name"),
        F.col("n_distinct").alias("prev_n_distinct"),
        F.col("total_records").alias("prev_total_records"))
    j = cur.join(prev, ["prev_upload_id", "pos"], "left")
    return j.select(
        "object_name", "upload_id", "version", "pos", "column_name", "n_distinct", "total_records",
        "prev_upload_id", "prev_column_name", "prev_n_distinct", "prev_total_records",
        (F.col("n_distinct") - F.col("prev_n_distinct")).alias("distinct_delta"))


# Value patterns of the column type report. ``\A`` and ``\z`` anchor at the very
# start and end of the value (a bare ``$`` would also match before a final CR).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+(\.[0-9]*)?[eE][+-]?[0-9]+|\.[0-9]+[eE][+-]?[0-9]+)\z"
BOOLEAN_PATTERN = r"\A(true|false|True|False|TRUE|FALSE)\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                     r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z")


def column_types(tagged: DataFrame, headers: DataFrame) -> DataFrame:
    """What kind of values each header column of a delimited upload holds.

    Per ``(upload_id, pos)``: cells of data lines (fields past the header width
    ignored, short lines simply lack the missing positions), empty cells, and
    cells that read as integer, decimal (a point or an exponent), boolean, date
    (``YYYY-MM-DD``) or timestamp (date, then time to minutes or finer, with an
    optional ``Z`` or ``+hh:mm`` zone).
    ``inferred_type`` is the narrowest type holding every non-empty cell:
    integer, decimal, boolean, date, timestamp, else string; ``empty`` when the
    column has no non-empty cell. One aggregate of flag sums, pre-aggregated in
    every map task, so a large upload adds one partial row per task and column.
    """
    data = tagged.where("is_data")
    cells = data.select("upload_id", F.posexplode(F.slice(split_fields("value"), 1, F.col("width")))
                        .alias("pos", "v"))

    def n_matching(pattern):
        return F.sum(F.col("v").rlike(pattern).cast("long"))

    counts = cells.groupBy("upload_id", "pos").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.sum((F.col("v") == "").cast("long")).alias("n_empty"),
        n_matching(INTEGER_PATTERN).alias("n_integer"),
        n_matching(DECIMAL_PATTERN).alias("n_decimal"),
        n_matching(BOOLEAN_PATTERN).alias("n_boolean"),
        n_matching(DATE_PATTERN).alias("n_date"),
        n_matching(TIMESTAMP_PATTERN).alias("n_timestamp"),
    )
    names = ("n_values", "n_empty", "n_integer", "n_decimal", "n_boolean", "n_date", "n_timestamp")
    joined = header_columns(headers).join(counts, ["upload_id", "pos"], "left").select(
        "upload_id", "pos", F.col("name").alias("column_name"),
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])
    filled = F.col("n_values") - F.col("n_empty")
    inferred = (
        F.when(filled == 0, "empty")
        .when(F.col("n_integer") == filled, "integer")
        .when(F.col("n_integer") + F.col("n_decimal") == filled, "decimal")
        .when(F.col("n_boolean") == filled, "boolean")
        .when(F.col("n_date") == filled, "date")
        .when(F.col("n_date") + F.col("n_timestamp") == filled, "timestamp")
        .otherwise("string")
    )
    return joined.withColumn("inferred_type", inferred)


def column_summary(uploads: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Most frequent value of each upload column, and count, range, mean and spread of its numbers.

    Uploads and failures follow :func:`profile_uploads`. A number is an optional
    sign, digits, and optionally a point with more digits. Of equally frequent
    values the least counts. Values are counted before any is compared, so that a
    large upload or a very common value is spread over tasks.
    """
    data = delimited_lines(uploads, lines, headers).where("is_data")
    cells = data.select("upload_id", F.posexplode(F.slice(split_fields("value"), 1, F.col("width"))).alias("pos", "value"))
    number = F.when(F.col("value").rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), F.col("value").try_cast("double"))
    numbers = cells.withColumn("x", number).groupBy("upload_id", "pos").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("x").alias("n_numbers"), F.min("x").alias("min_number"),
        F.max("x").alias("max_number"), F.avg("x").alias("mean_number"), F.stddev_samp("x").alias("stddev_number"))
    tops = cells.groupBy("upload_id", "pos", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("upload_id", "pos").agg(
        F.min(F.struct((-F.col("n")).alias("less"), "value")).alias("top"))
    per_upload = Window.partitionBy("upload_id")
    found = header_columns(headers).join(numbers, ["upload_id", "pos"], "left").join(tops, ["upload_id", "pos"], "left")
    lines_there = F.coalesce("n_lines", F.lit(0))
    whole = found.withColumn("short", F.max(lines_there).over(per_upload) != F.min(lines_there).over(per_upload)).where("NOT short")
    return whole.select(
        "upload_id", "pos", F.col("name").alias("column_name"), F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.less"), F.lit(0)).cast("long").alias("top_count"),
        F.coalesce("n_numbers", F.lit(0)).cast("long").alias("n_numbers"),
        "min_number", "max_number", "mean_number", "stddev_number")
