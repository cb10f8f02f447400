"""Device reports over devices uploads and over the typed device table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colcensus.operators import devices as D
from colcensus.operators.profiling import (
    approx_column_profile,
    column_profile,
    dedup_rows,
    distinct_count,
    distinct_values,
    null_profile,
    top_values,
)
from colcensus.plans.outputs import run_folder, upload_side_tables, write_table
from colcensus.plans.sql_common import DEVICES
from colcensus.sinks.render import report_json
from colcensus.sources.tables import read_table
from colcensus.sources.uploads import DEVICE_COLUMNS, device_upload_lines


def _device_lines(spark: SparkSession, data_dir: str, job: str = "device_lines") -> DataFrame:
    uploads, lines = read_table(spark, data_dir, "uploads"), read_table(spark, data_dir, "upload_lines")
    headers = upload_side_tables(spark, uploads, lines, run_folder(spark, job), headers=True)
    return device_upload_lines(uploads, lines, headers)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_rows")


def device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per devices upload, the six-number report over its data lines."""
    return D.device_report(_device_lines(spark, data_dir))


def device_report_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report counting the header and every other line as data, as first published."""
    return D.device_report(_device_lines(spark, data_dir), include_header=True)


def device_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each devices upload's report as the JSON object the device job stores."""
    return report_json(D.device_report(_device_lines(spark, data_dir)), D.REPORT_COLUMNS,
                       keep=("upload_id",))


def device_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per devices upload: lines missing a handle, exact markers and the floored percentage."""
    return D.device_missing_report(_device_lines(spark, data_dir))


def device_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices data lines as five columns; shorter lines are written to a quarantine table."""
    rows, quarantine = D.device_upload_rows(_device_lines(spark, data_dir))
    write_table(quarantine, f"{run_folder(spark, 'device_upload_rows')}/quarantine",
                sort_by=("upload_id", "line_no"))
    return rows


def device_rows_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and exact distinct values of every column of the typed device table."""
    return column_profile(_rows(spark, data_dir))


def approx_device_rows_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-NULL values of every device-table column in one pass."""
    return approx_column_profile(_rows(spark, data_dir))


def device_rows_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, empty strings and NaNs per column of the device table."""
    return null_profile(_rows(spark, data_dir))


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of each device string column."""
    return top_values(_rows(spark, data_dir), DEVICE_COLUMNS, k=10)


def device_os_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct operating-system values, NULL and empty string included."""
    return distinct_values(_rows(spark, data_dir), "device_os")


def device_id_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of distinct device ids, NULL counted as a value."""
    return distinct_count(_rows(spark, data_dir), "device_id")


def device_rows_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated device rows collapsed, with their number of copies."""
    return dedup_rows(_rows(spark, data_dir))


def missing_handle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device rows whose handle is NULL or holds the ``-1`` marker."""
    return D.missing_handle_rows(_rows(spark, data_dir))


def present_handle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device rows that carry a handle; with the missing rows a partition of the table."""
    return D.present_handle_rows(_rows(spark, data_dir))


def handle_missing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with and without a handle and the floored percentage missing."""
    return D.handle_missing_stats(_rows(spark, data_dir))


def device_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-number device report over the typed device table."""
    return D.device_rows_report(_rows(spark, data_dir))


def device_value_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device type, OS and country column: raw against trimmed, lower-cased distinct counts."""
    return D.normalized_value_report(_rows(spark, data_dir))


def distinct_handle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct real handles - the number of users - and the rows carrying one."""
    return D.distinct_handle_count(_rows(spark, data_dir))


def devices_per_handle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per real handle: distinct devices, types and countries, first and last seen."""
    return D.devices_per_handle(_rows(spark, data_dir))


def country_device_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct devices and missing handles per country and device type."""
    return D.country_device_mix(_rows(spark, data_dir))


def shared_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids seen under two or more real handles, with those handles."""
    return D.shared_device_ids(_rows(spark, data_dir))


def recover_missing_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device table with missing handles filled in where the device shows exactly one."""
    return D.recover_missing_handles(read_table(spark, data_dir, "device_rows"))


def device_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real handles grouped into clusters linked through shared device ids."""
    return D.device_identity_clusters(_rows(spark, data_dir))


def handle_marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handle values by class - NULL, empty, marker, containing the marker, present."""
    return D.handle_marker_audit(_rows(spark, data_dir))


def missing_rate_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source upload, rows missing a handle and the floored percentage."""
    return D.missing_rate_by_upload(_rows(spark, data_dir))


def approx_devices_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, exact rows and approximate distinct devices and real handles."""
    return D.approx_devices_by_country(_rows(spark, data_dir))


# ---- reference SQL (DuckDB) stating each job's result --------------------

_REPORT_OVER = """
SELECT upload_id, count(*) FILTER (WHERE {where}) AS total_records,
       count(*) FILTER (WHERE {where} AND NOT contains(f[1], '-1')) AS num_uniq_handles,
       count(DISTINCT f[2]) FILTER (WHERE {where}) AS num_unique_deviceid,
       count(DISTINCT f[3]) FILTER (WHERE {where}) AS num_unique_devicetypes,
       count(DISTINCT f[4]) FILTER (WHERE {where}) AS num_unique_deviceos,
       count(DISTINCT f[5]) FILTER (WHERE {where}) AS num_unique_dev_country
FROM dev_all GROUP BY upload_id HAVING count(*) FILTER (WHERE {where} AND len(f) < 5) = 0"""

DEVICE_REPORT_SQL = f"WITH {DEVICES}" + _REPORT_OVER.format(where="is_data")

DEVICE_REPORT_AS_PUBLISHED_SQL = f"WITH {DEVICES}" + _REPORT_OVER.format(where="true")

DEVICE_REPORT_JSON_SQL = f"""WITH {DEVICES}, rep AS ({_REPORT_OVER.format(where="is_data")})
SELECT upload_id, CAST(json_object('total_records', total_records, 'num_uniq_handles', num_uniq_handles,
  'num_unique_deviceid', num_unique_deviceid, 'num_unique_devicetypes', num_unique_devicetypes,
  'num_unique_deviceos', num_unique_deviceos, 'num_unique_dev_country', num_unique_dev_country)
  AS VARCHAR) AS result FROM rep"""

DEVICE_MISSING_REPORT_SQL = f"""WITH {DEVICES}
SELECT upload_id, count(*) FILTER (WHERE is_data) AS total_records,
       count(*) FILTER (WHERE is_data AND contains(f[1], '-1')) AS n_missing,
       count(*) FILTER (WHERE is_data AND f[1] = '-1') AS n_exact_marker,
       CAST((count(*) FILTER (WHERE is_data AND contains(f[1], '-1'))) * 100
            // nullif(count(*) FILTER (WHERE is_data), 0) AS DOUBLE) AS pct_missing
FROM dev_all GROUP BY upload_id HAVING count(*) FILTER (WHERE is_data AND len(f) < 5) = 0"""

DEVICE_UPLOAD_ROWS_SQL = f"""WITH {DEVICES}
SELECT upload_id, line_no, f[1] AS handle, f[2] AS device_id, f[3] AS device_type, f[4] AS device_os,
       f[5] AS country FROM dev_all WHERE is_data AND len(f) >= 5"""

_DEVICE_COLS = ("handle", "device_id", "device_type", "device_os", "country", "anon_c0", "anon_c1",
                "anon_c2", "source_upload_id", "ingested_at")

DEVICE_ROWS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS pos, '{c}' AS column_name, "
    f"count(DISTINCT {c}) + coalesce(max(CAST({c} IS NULL AS BIGINT)), 0) AS n_distinct, "
    f"count(*) AS total_records FROM device_rows" for i, c in enumerate(_DEVICE_COLS))

DEVICE_ROWS_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS pos, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE {c} = '')" if i < 5 else "CAST(0 AS BIGINT)") + " AS n_empty, "
    + ("count(*) FILTER (WHERE isnan(anon_c1))" if c == "anon_c1" else "CAST(0 AS BIGINT)") + " AS n_nan, "
    f"count({c}) AS n_filled, count(*) FILTER (WHERE {c} IS NULL) * 100.0 / count(*) AS pct_null "
    "FROM device_rows" for i, c in enumerate(_DEVICE_COLS))

COLUMN_TOP_VALUES_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM device_rows" for c in _DEVICE_COLS[:5]) + """),
c AS (SELECT column_name, value, count(*) AS cnt FROM v GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value ASC NULLS FIRST) AS rk FROM c)
SELECT column_name, CAST(rk AS INTEGER) AS rank, value, cnt FROM r WHERE rk <= 10"""

DEVICE_OS_VALUES_SQL = "SELECT DISTINCT device_os AS value FROM device_rows"

DEVICE_ID_DISTINCT_COUNT_SQL = (
    "SELECT count(DISTINCT device_id) + coalesce(max(CAST(device_id IS NULL AS BIGINT)), 0) AS n_distinct "
    "FROM device_rows")

DEVICE_ROWS_DEDUP_SQL = f"""SELECT {', '.join(_DEVICE_COLS)}, count(*) AS occurrences
FROM device_rows GROUP BY ALL"""

_MISSING = "(handle IS NULL OR contains(handle, '-1'))"

MISSING_HANDLE_ROWS_SQL = f"SELECT * FROM device_rows WHERE {_MISSING}"

PRESENT_HANDLE_ROWS_SQL = f"SELECT * FROM device_rows WHERE NOT {_MISSING}"

HANDLE_MISSING_STATS_SQL = f"""SELECT count(*) AS total_records, count(*) FILTER (WHERE NOT {_MISSING}) AS n_present,
  count(*) FILTER (WHERE {_MISSING}) AS n_missing,
  CAST(count(*) FILTER (WHERE {_MISSING}) * 100 // nullif(count(*), 0) AS DOUBLE) AS pct_missing
FROM device_rows"""

DEVICE_ROWS_REPORT_SQL = f"""SELECT count(*) AS total_records, count(*) FILTER (WHERE NOT {_MISSING}) AS num_uniq_handles,
  count(DISTINCT device_id) + coalesce(max(CAST(device_id IS NULL AS BIGINT)), 0) AS num_unique_deviceid,
  count(DISTINCT device_type) + coalesce(max(CAST(device_type IS NULL AS BIGINT)), 0) AS num_unique_devicetypes,
  count(DISTINCT device_os) + coalesce(max(CAST(device_os IS NULL AS BIGINT)), 0) AS num_unique_deviceos,
  count(DISTINCT country) + coalesce(max(CAST(country IS NULL AS BIGINT)), 0) AS num_unique_dev_country
FROM device_rows"""

DEVICE_VALUE_NORMALIZATION_SQL = """WITH cells AS (
  SELECT 'device_type' AS column_name, device_type AS raw FROM device_rows
  UNION ALL SELECT 'device_os', device_os FROM device_rows
  UNION ALL SELECT 'country', country FROM device_rows),
vals AS (SELECT column_name, raw, lower(trim(raw)) AS normalized, count(*) AS n_rows
  FROM cells GROUP BY column_name, raw)
SELECT column_name, count(*) AS n_distinct_raw,
  count(DISTINCT normalized) + max(CAST(normalized IS NULL AS BIGINT)) AS n_distinct_normalized,
  count(*) - count(DISTINCT normalized) - max(CAST(normalized IS NULL AS BIGINT)) AS n_values_merged,
  coalesce(sum(n_rows) FILTER (WHERE raw IS NOT NULL AND raw <> normalized), 0) AS n_rows_changed
FROM vals GROUP BY column_name"""

DISTINCT_HANDLE_COUNT_SQL = f"""SELECT count(DISTINCT handle) AS n_handles, count(*) AS n_rows
FROM device_rows WHERE NOT {_MISSING}"""

DEVICES_PER_HANDLE_SQL = f"""SELECT handle, count(*) AS n_rows, count(DISTINCT device_id) AS n_devices,
  count(DISTINCT device_type) AS n_types, count(DISTINCT country) AS n_countries,
  min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM device_rows WHERE NOT {_MISSING} GROUP BY handle"""

COUNTRY_DEVICE_MIX_SQL = f"""SELECT country, device_type, count(*) AS n_rows, count(DISTINCT device_id) AS n_devices,
  count(*) FILTER (WHERE {_MISSING}) AS n_missing_handle FROM device_rows GROUP BY country, device_type"""

SHARED_DEVICE_IDS_SQL = f"""SELECT device_id, count(DISTINCT handle) AS n_handles, list(DISTINCT handle ORDER BY handle) AS handles
FROM device_rows WHERE device_id IS NOT NULL AND NOT {_MISSING}
GROUP BY device_id HAVING count(DISTINCT handle) >= 2"""

HANDLE_MARKER_AUDIT_SQL = """WITH c AS (SELECT handle, CASE WHEN handle IS NULL THEN 'null' WHEN handle = '' THEN 'empty'
    WHEN handle = '-1' THEN 'marker' WHEN contains(handle, '-1') THEN 'contains_marker' ELSE 'present' END AS cls
  FROM device_rows)
SELECT cls AS handle_class, count(*) AS n_rows, count(DISTINCT handle) AS n_distinct,
       cls IN ('null', 'marker', 'contains_marker') AS counted_missing FROM c GROUP BY cls"""

MISSING_RATE_BY_UPLOAD_SQL = f"""SELECT source_upload_id, count(*) AS total_records,
  count(*) FILTER (WHERE {_MISSING}) AS n_missing,
  CAST(count(*) FILTER (WHERE {_MISSING}) * 100 // count(*) AS DOUBLE) AS pct_missing
FROM device_rows GROUP BY source_upload_id"""
