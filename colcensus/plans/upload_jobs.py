"""Jobs over uploaded files: cleaning, headers, profiles, validation and CSV extraction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colcensus.functions.text import name_uuid
from colcensus.operators import content_model as CM
from colcensus.operators import uploads as U
from colcensus.operators.web import normalize_upload_urls as _normalize_urls
from colcensus.plans.outputs import run_folder, upload_side_tables, write_and_reload, write_table
from colcensus.plans.sql_common import CLEAN_LINES, DELIMITED
from colcensus.sinks.keyed_store import KeyedStore
from colcensus.sources.tables import read_table
from colcensus.sources.uploads import clean_lines


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "uploads"), read_table(spark, data_dir, "upload_lines")


def materialised_headers(spark: SparkSession, uploads: DataFrame, lines: DataFrame,
                         out: str) -> DataFrame:
    """Headers of delimited uploads, written once (see :func:`upload_side_tables`)."""
    return upload_side_tables(spark, uploads, lines, out, headers=True)


def upload_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload line with its trailing CR and first-line BOM removed."""
    lines = read_table(spark, data_dir, "upload_lines")
    firsts = upload_side_tables(spark, None, lines, run_folder(spark, "upload_lines_clean"), firsts=True)
    return clean_lines(lines, firsts).select("upload_id", "line_no", "value")


def upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of each delimited upload, from its cleaned first line."""
    uploads, lines = _tables(spark, data_dir)
    return U.header_columns(U.delimited_headers(uploads, lines))


def split_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned line of delimited uploads split on commas: field count, first and last field."""
    uploads, lines = _tables(spark, data_dir)
    firsts = upload_side_tables(spark, uploads, lines, run_folder(spark, "split_line_fields"), firsts=True)
    return U.split_line_fields(uploads, lines, firsts)


def delimited_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited uploads as naive comma-split cells named by their header, one row per cell."""
    uploads, lines = _tables(spark, data_dir)
    headers = materialised_headers(spark, uploads, lines, run_folder(spark, "delimited_cells"))
    return U.delimited_cells(uploads, lines, headers)


def profile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every delimited upload; writes the profile table and the failed uploads.

    The profile is written keyed by upload (sorted on ``upload_id, pos``) with the
    failures and their reasons beside it; the written profile is returned.
    """
    uploads, lines = _tables(spark, data_dir)
    out = run_folder(spark, "profile_uploads")
    headers = materialised_headers(spark, uploads, lines, out)
    status = write_and_reload(spark, U.profile_with_status(uploads, lines, headers),
                              f"{out}/status", sort_by=("upload_id", "pos"))
    profile, failures = U.split_profile(status, uploads)
    write_table(failures, f"{out}/failures", sort_by=("upload_id",))
    return write_and_reload(spark, profile, f"{out}/profile", sort_by=("upload_id", "pos"))


def profile_uploads_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles where short lines are padded with NULL instead of failing the upload."""
    uploads, lines = _tables(spark, data_dir)
    headers = materialised_headers(spark, uploads, lines, run_folder(spark, "profile_uploads_lenient"))
    return U.profile_uploads_lenient(uploads, lines, headers)


def approx_upload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column distinct counts of every delimited upload from HyperLogLog++ sketches."""
    uploads, lines = _tables(spark, data_dir)
    headers = materialised_headers(spark, uploads, lines, run_folder(spark, "approx_upload_profile"))
    return U.approx_upload_profile(uploads, lines, headers=headers)


def upload_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload column's most frequent value, and what its numbers look like."""
    uploads, lines = _tables(spark, data_dir)
    headers = materialised_headers(spark, uploads, lines, run_folder(spark, "upload_column_summary"))
    return U.column_summary(uploads, lines, headers)


def profile_result_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload's published profile JSON, also stored in the result store under its job id.

    The id is that of the statistics job for the upload's URL; of several uploads
    at one URL the latest counts, as it does for that job.
    """
    uploads, lines = _tables(spark, data_dir)
    out = run_folder(spark, "profile_result_json")
    headers = materialised_headers(spark, uploads, lines, out)
    job_id = name_uuid(uuid.NAMESPACE_URL, F.concat(F.lit("statistics:"), F.col("url"))).alias("job_id")
    rendered = write_and_reload(spark, U.profile_result_json(U.profile_uploads(uploads, lines, headers)).join(
        uploads.select("upload_id", "uploaded_at", job_id), "upload_id"), f"{out}/rendered")
    latest = F.max_by("result", F.struct("uploaded_at", "upload_id")).alias("result")
    KeyedStore(spark, f"{out}/results", "job_id").write(rendered.groupBy("job_id").agg(latest))
    return rendered.select("upload_id", "result")


def ragged_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines whose field count differs from the header; written as a table."""
    uploads, lines = _tables(spark, data_dir)
    out = run_folder(spark, "ragged_line_quarantine")
    headers = materialised_headers(spark, uploads, lines, out)
    return write_and_reload(spark, U.ragged_lines(uploads, lines, headers), f"{out}/quarantine",
                            sort_by=("upload_id", "line_no"))


def header_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names used twice or named ``total_records``: the columns a published profile loses."""
    uploads, lines = _tables(spark, data_dir)
    return U.header_name_clashes(U.delimited_headers(uploads, lines))


def upload_header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct header lines across delimited uploads and how many uploads use each."""
    uploads, lines = _tables(spark, data_dir)
    return U.upload_header_variants(uploads, U.delimited_headers(uploads, lines))


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validation row per upload; written as a table."""
    uploads, lines = _tables(spark, data_dir)
    out = run_folder(spark, "upload_validation")
    firsts = upload_side_tables(spark, uploads, lines, out, first_lines=True)
    return write_and_reload(spark, U.upload_validation(uploads, lines, firsts), f"{out}/report",
                            sort_by=("upload_id",))


def quote_split_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines where naive comma splitting and quote-aware CSV parsing disagree."""
    uploads, lines = _tables(spark, data_dir)
    headers = materialised_headers(spark, uploads, lines, run_folder(spark, "quote_split_mismatch"))
    return U.quote_split_mismatch(uploads, lines, headers)


def extract_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-aware CSV cells of delimited uploads; rejected lines are quarantined.

    Both the cells and the rejected lines are written as tables; the written
    cells are returned.
    """
    uploads, lines = _tables(spark, data_dir)
    out = run_folder(spark, "extract_csv_uploads")
    firsts = upload_side_tables(spark, uploads, lines, out, firsts=True)
    parsed = write_and_reload(spark, U.csv_parsed_lines(uploads, lines, firsts), f"{out}/parsed")
    write_table(U.csv_rejected_lines(parsed), f"{out}/rejected", sort_by=("upload_id", "line_no"))
    return write_and_reload(spark, U.extract_csv_cells(parsed), f"{out}/cells",
                            sort_by=("upload_id", "line_no", "pos"))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeated within an upload, with their count and first and last line numbers."""
    lines = read_table(spark, data_dir, "upload_lines")
    firsts = upload_side_tables(spark, None, lines, run_folder(spark, "duplicate_lines"), firsts=True)
    return U.duplicate_lines(lines, firsts)


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads with identical content grouped under their least id, so each is profiled once."""
    return U.duplicate_uploads(read_table(spark, data_dir, "upload_lines"))


def upload_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-uploads under one object name: version number, line count and change from the last version."""
    uploads, lines = _tables(spark, data_dir)
    return U.upload_versions(uploads, lines)


def upload_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per re-uploaded file, each column's distinct and row counts beside the previous version's."""
    uploads, lines = _tables(spark, data_dir)
    out = run_folder(spark, "upload_profile_drift")
    headers = materialised_headers(spark, uploads, lines, out)
    profile = write_and_reload(spark, U.profile_uploads(uploads, lines, headers), f"{out}/profile",
                               sort_by=("upload_id", "pos"))
    return U.upload_profile_drift(U.upload_versions(uploads, lines), profile)


def upload_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delimited upload column: counts of empty, numeric, boolean and date values and the inferred type."""
    uploads, lines = _tables(spark, data_dir)
    headers = materialised_headers(spark, uploads, lines, run_folder(spark, "upload_column_types"))
    return U.column_types(U.delimited_lines(uploads, lines, headers), headers)


def upload_content_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from content whether an upload is delimited and flag names that disagree.

    Per-upload content features are written once (training reads them on every
    optimiser iteration), a logistic regression is fitted on the training
    uploads and saved beside them (``PipelineModel.load`` reads it back), and
    every upload is scored; held-out uploads measure the accuracy.
    """
    uploads, lines = _tables(spark, data_dir)
    out = run_folder(spark, "upload_content_kinds")
    features = write_and_reload(spark, CM.content_features(lines), f"{out}/features",
                                sort_by=("upload_id",))
    scores, model = CM.content_kind_model(uploads, lines, features)
    if model is not None:
        model.write().overwrite().save(f"{out}/model")
    return scores


def normalize_upload_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload location as scheme, bucket, decoded key and a readable ``s3a://`` path."""
    return _normalize_urls(read_table(spark, data_dir, "uploads"))


# ---- reference SQL (DuckDB) stating each job's result --------------------

UPLOAD_COLUMN_TYPES_SQL = f"""WITH {DELIMITED},
cells AS (SELECT upload_id, CAST(generate_subscripts(f[1:width], 1) - 1 AS INTEGER) AS pos,
                 unnest(f[1:width]) AS v FROM data),
cnt AS (SELECT upload_id, pos, count(*) AS n_values, count(*) FILTER (WHERE v = '') AS n_empty,
          count(*) FILTER (WHERE regexp_matches(v, '{U.INTEGER_PATTERN}')) AS n_integer,
          count(*) FILTER (WHERE regexp_matches(v, '{U.DECIMAL_PATTERN}')) AS n_decimal,
          count(*) FILTER (WHERE regexp_matches(v, '{U.BOOLEAN_PATTERN}')) AS n_boolean,
          count(*) FILTER (WHERE regexp_matches(v, '{U.DATE_PATTERN}')) AS n_date,
          count(*) FILTER (WHERE regexp_matches(v, '{U.TIMESTAMP_PATTERN}')) AS n_timestamp
        FROM cells GROUP BY upload_id, pos),
hpos AS (SELECT upload_id, CAST(generate_subscripts(hf, 1) - 1 AS INTEGER) AS pos, unnest(hf) AS column_name
         FROM hdr),
j AS (SELECT hp.upload_id, hp.pos, hp.column_name, coalesce(n_values, 0) AS n_values,
        coalesce(n_empty, 0) AS n_empty, coalesce(n_integer, 0) AS n_integer,
        coalesce(n_decimal, 0) AS n_decimal, coalesce(n_boolean, 0) AS n_boolean,
        coalesce(n_date, 0) AS n_date, coalesce(n_timestamp, 0) AS n_timestamp
      FROM hpos hp LEFT JOIN cnt USING (upload_id, pos))
SELECT *, CASE WHEN n_values - n_empty = 0 THEN 'empty'
               WHEN n_integer = n_values - n_empty THEN 'integer'
               WHEN n_integer + n_decimal = n_values - n_empty THEN 'decimal'
               WHEN n_boolean = n_values - n_empty THEN 'boolean'
               WHEN n_date = n_values - n_empty THEN 'date'
               WHEN n_date + n_timestamp = n_values - n_empty THEN 'timestamp'
               ELSE 'string' END AS inferred_type
FROM j"""

UPLOAD_LINES_CLEAN_SQL = f"WITH {CLEAN_LINES} SELECT upload_id, line_no, value FROM clean"

UPLOAD_HEADERS_SQL = f"""WITH {DELIMITED}
SELECT upload_id, CAST(generate_subscripts(hf, 1) - 1 AS INTEGER) AS pos, unnest(hf) AS name FROM hdr"""

SPLIT_LINE_FIELDS_SQL = f"""WITH {DELIMITED}
SELECT upload_id, line_no, CAST(len(f) AS INTEGER) AS n_fields, f[1] AS first_field, f[-1] AS last_field
FROM (SELECT upload_id, line_no, string_split(value, ',') AS f FROM delim)"""

DELIMITED_CELLS_SQL = f"""WITH {DELIMITED}
SELECT upload_id, line_no, CAST(pos AS INTEGER) AS pos, hf[pos + 1] AS column_name, f[pos + 1] AS value
FROM (SELECT *, unnest(range(least(len(f), width))) AS pos FROM data)"""

_PROFILE_CTES = """,
bad AS (SELECT DISTINCT upload_id FROM data WHERE len(f) < width),
cells AS (SELECT upload_id, pos, f[pos + 1] AS v FROM (SELECT *, unnest(range(width)) AS pos FROM data)),
cnt AS (SELECT upload_id, pos, count(DISTINCT v) + coalesce(max(CAST(v IS NULL AS BIGINT)), 0) AS nd
        FROM cells GROUP BY upload_id, pos),
tot AS (SELECT upload_id, count(*) AS n FROM data GROUP BY upload_id),
hpos AS (SELECT upload_id, hf, unnest(range(width)) AS pos FROM hdr)"""

_PROFILE_SELECT = """
SELECT hp.upload_id, CAST(hp.pos AS INTEGER) AS pos, hp.hf[hp.pos + 1] AS column_name,
       coalesce(cnt.nd, 0) AS n_distinct, coalesce(tot.n, 0) AS total_records
FROM hpos hp LEFT JOIN cnt USING (upload_id, pos) LEFT JOIN tot USING (upload_id)"""

PROFILE_UPLOADS_SQL = (f"WITH {DELIMITED}{_PROFILE_CTES}{_PROFILE_SELECT}"
                       " WHERE hp.upload_id NOT IN (SELECT upload_id FROM bad)")

PROFILE_UPLOADS_LENIENT_SQL = f"WITH {DELIMITED}{_PROFILE_CTES}{_PROFILE_SELECT}"

PROFILE_RESULT_JSON_SQL = f"""WITH {DELIMITED}{_PROFILE_CTES},
prof AS (SELECT hp.upload_id, hp.pos, hp.hf[hp.pos + 1] AS column_name,
       coalesce(cnt.nd, 0) AS n_distinct, coalesce(tot.n, 0) AS total_records
       FROM hpos hp LEFT JOIN cnt USING (upload_id, pos) LEFT JOIN tot USING (upload_id)
       WHERE hp.upload_id NOT IN (SELECT upload_id FROM bad)),
entries AS (SELECT upload_id, 'total_records' AS k, any_value(total_records) AS v, -1 AS pos
            FROM prof GROUP BY upload_id
            UNION ALL SELECT upload_id, column_name, n_distinct, pos FROM prof),
last AS (SELECT upload_id, k, arg_max(v, pos) AS v FROM entries GROUP BY upload_id, k)
SELECT upload_id, CAST(to_json(map(list(k ORDER BY k), list(v ORDER BY k))) AS VARCHAR) AS result
FROM last GROUP BY upload_id"""

RAGGED_LINE_QUARANTINE_SQL = f"""WITH {DELIMITED}
SELECT upload_id, line_no, CAST(len(f) AS INTEGER) AS n_fields, CAST(width AS INTEGER) AS header_width,
       CASE WHEN len(f) < width THEN 'short' ELSE 'long' END AS kind, value
FROM data WHERE len(f) <> width"""

HEADER_NAME_CLASHES_SQL = f"""WITH {DELIMITED},
names AS (SELECT upload_id, CAST(generate_subscripts(hf, 1) - 1 AS INTEGER) AS pos, unnest(hf) AS name FROM hdr)
SELECT upload_id, name, CAST(count(*) AS INTEGER) AS n_positions, list(pos ORDER BY pos) AS positions,
       name = 'total_records' AS collides_with_count
FROM names GROUP BY upload_id, name HAVING count(*) >= 2 OR name = 'total_records'"""

UPLOAD_HEADER_VARIANTS_SQL = f"""WITH {DELIMITED}
SELECT header, count(*) AS n_uploads, CAST(any_value(width) AS INTEGER) AS width,
       min(uploaded_at) AS first_seen, min(upload_id) AS example_upload_id
FROM hdr JOIN uploads USING (upload_id) GROUP BY header"""

UPLOAD_VALIDATION_SQL = f"""WITH {CLEAN_LINES},
hdr AS (SELECT upload_id, value AS header, len(string_split(value, ',')) AS width FROM clean WHERE is_first),
per AS (SELECT c.upload_id, count(*) AS n_lines,
          bool_or(c.is_first AND starts_with(u.value, chr(65279))) AS has_bom,
          count(*) FILTER (WHERE suffix(u.value, chr(13))) AS n_crlf,
          count(*) FILTER (WHERE c.value = '') AS n_blank,
          CAST(max(length(c.value)) AS INTEGER) AS max_line_chars,
          count(*) FILTER (WHERE c.value <> h.header AND len(string_split(c.value, ',')) < h.width) AS n_short,
          count(*) FILTER (WHERE c.value <> h.header AND len(string_split(c.value, ',')) > h.width) AS n_long,
          CAST(any_value(h.width) AS INTEGER) AS width
        FROM clean c JOIN upload_lines u USING (upload_id, line_no) JOIN hdr h USING (upload_id)
        GROUP BY c.upload_id)
SELECT k.upload_id, k.is_delimited, coalesce(p.n_lines, 0) AS n_lines, coalesce(p.has_bom, false) AS has_bom,
       coalesce(p.n_crlf, 0) AS n_crlf, coalesce(p.n_blank, 0) AS n_blank, p.max_line_chars,
       CASE WHEN k.is_delimited AND p.n_lines IS NOT NULL THEN p.width END AS header_width,
       CASE WHEN k.is_delimited AND p.n_lines IS NOT NULL THEN p.n_short END AS n_short,
       CASE WHEN k.is_delimited AND p.n_lines IS NOT NULL THEN p.n_long END AS n_long,
       CASE WHEN p.n_lines IS NULL THEN 'empty'
            WHEN k.is_delimited AND p.n_short > 0 THEN 'ragged' ELSE 'ok' END AS status
FROM kinds k LEFT JOIN per p USING (upload_id)"""

DUPLICATE_LINES_SQL = f"""WITH {CLEAN_LINES}
SELECT upload_id, value, count(*) AS n, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM clean GROUP BY upload_id, value HAVING count(*) >= 2"""

DUPLICATE_UPLOADS_SQL = """WITH content AS (
  SELECT upload_id, list(value ORDER BY line_no) AS seq, count(*) AS n_lines FROM upload_lines GROUP BY upload_id),
grp AS (SELECT seq, min(upload_id) AS group_id, count(*) AS n_uploads FROM content GROUP BY seq HAVING count(*) >= 2)
SELECT c.upload_id, g.group_id, g.n_uploads, c.n_lines FROM content c JOIN grp g USING (seq)"""

UPLOAD_VERSIONS_SQL = """WITH n AS (SELECT upload_id, count(*) AS n FROM upload_lines GROUP BY upload_id),
u AS (SELECT object_name, upload_id, uploaded_at, coalesce(n.n, 0) AS n_lines,
             count(*) OVER (PARTITION BY object_name) AS n_versions
      FROM uploads LEFT JOIN n USING (upload_id))
SELECT object_name, upload_id,
       CAST(row_number() OVER w AS INTEGER) AS version, uploaded_at, n_lines,
       lag(upload_id) OVER w AS prev_upload_id, n_lines - lag(n_lines) OVER w AS line_delta
FROM u WHERE n_versions >= 2 WINDOW w AS (PARTITION BY object_name ORDER BY uploaded_at, upload_id)"""

UPLOAD_PROFILE_DRIFT_SQL = f"""WITH {DELIMITED}{_PROFILE_CTES},
prof AS (SELECT hp.upload_id, CAST(hp.pos AS INTEGER) AS pos, hp.hf[hp.pos + 1] AS column_name,
       coalesce(cnt.nd, 0) AS n_distinct, coalesce(tot.n, 0) AS total_records
       FROM hpos hp LEFT JOIN cnt USING (upload_id, pos) LEFT JOIN tot USING (upload_id)
       WHERE hp.upload_id NOT IN (SELECT upload_id FROM bad)),
v AS (SELECT object_name, upload_id, CAST(row_number() OVER w AS INTEGER) AS version,
             lag(upload_id) OVER w AS prev_upload_id
      FROM uploads WINDOW w AS (PARTITION BY object_name ORDER BY uploaded_at, upload_id))
SELECT v.object_name, v.upload_id, v.version, p.pos, p.column_name, p.n_distinct, p.total_records,
       v.prev_upload_id, q.column_name AS prev_column_name, q.n_distinct AS prev_n_distinct,
       q.total_records AS prev_total_records, p.n_distinct - q.n_distinct AS distinct_delta
FROM v JOIN prof p USING (upload_id)
LEFT JOIN prof q ON q.upload_id = v.prev_upload_id AND q.pos = p.pos
WHERE v.prev_upload_id IS NOT NULL"""

NORMALIZE_UPLOAD_URLS_SQL = """WITH p AS (
  SELECT upload_id, lower(regexp_extract(url, '^([^:/]+)://([^/]*)/(.*)$', 1)) AS scheme,
         regexp_extract(url, '^([^:/]+)://([^/]*)/(.*)$', 2) AS host,
         regexp_extract(url, '^([^:/]+)://([^/]*)/(.*)$', 3) AS rest FROM uploads),
b AS (SELECT *, CASE WHEN scheme IN ('s3n', 's3a', 's3') THEN host
                     WHEN scheme = 'https' THEN split_part(host, '.', 1) END AS bucket FROM p)
SELECT upload_id, scheme, bucket,
       CASE WHEN bucket IS NOT NULL THEN url_decode(replace(rest, '+', ' ')) END AS object_key,
       CASE WHEN bucket IS NOT NULL THEN 's3a://' || bucket || '/' || rest END AS path
FROM b"""
