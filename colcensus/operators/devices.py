"""Device reports: over devices uploads (raw lines) and over the typed device table.

The six-number device report counts records, rows with a present handle (a row
count, published as ``num_uniq_handles``) and distinct device ids, types,
operating systems and countries. All numbers come from one aggregate per upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colcensus.functions.fields import field, is_missing, is_real_handle, split_fields
from colcensus.operators.missing import floored_percentage, missing_count, present_count
from colcensus.operators.profiling import distinct_with_null
from colcensus.session import materialise
from colcensus.sources.uploads import DEVICE_COLUMNS

REPORT_COLUMNS = ("total_records", "num_uniq_handles", "num_unique_deviceid",
                  "num_unique_devicetypes", "num_unique_deviceos", "num_unique_dev_country")


def _device_report_from_lines(lines: DataFrame, counted) -> DataFrame:
    """The report over the ``counted`` lines of each upload; an upload without any has zeros."""
    per_line = lines.select("upload_id", F.when(counted, split_fields("value")).alias("f"))
    agg = per_line.groupBy("upload_id").agg(
        F.count("f").alias("total_records"),
        F.count_if(~field("f", 0).contains("-1")).alias("num_uniq_handles"),
        F.count_distinct(field("f", 1)).alias("num_unique_deviceid"),
        F.count_distinct(field("f", 2)).alias("num_unique_devicetypes"),
        F.count_distinct(field("f", 3)).alias("num_unique_deviceos"),
        F.count_distinct(field("f", 4)).alias("num_unique_dev_country"),
        F.count_if(F.col("f").isNotNull() & (F.size("f") < 5)).alias("_short"),
    )
    return agg.where(F.col("_short") == 0).select("upload_id", *REPORT_COLUMNS)


def device_report(device_lines: DataFrame, include_header: bool = False) -> DataFrame:
    """Per devices upload, the six-number report over its comma-split lines.

    ``include_header=False`` drops lines equal to the header; ``True`` counts every
    line - header, repeated headers and blank lines - as the original job did. An
    upload with any counted line of fewer than five fields gives no row.
    """
    return _device_report_from_lines(device_lines, F.lit(True) if include_header else F.col("is_data"))


def device_missing_report(device_lines: DataFrame) -> DataFrame:
    """Per devices upload: data lines, lines missing a handle, exact markers, floored percentage."""
    data = device_lines.select("upload_id", F.when(F.col("is_data"), split_fields("value")).alias("f"))
    h = field("f", 0)
    agg = data.groupBy("upload_id").agg(
        F.count("f").alias("total_records"),
        F.count_if(h.contains("-1")).alias("n_missing"),
        F.count_if(h == "-1").alias("n_exact_marker"),
        F.count_if(F.col("f").isNotNull() & (F.size("f") < 5)).alias("_short"),
    )
    return agg.where(F.col("_short") == 0).select(
        "upload_id", "total_records", "n_missing", "n_exact_marker",
        F.when(F.col("total_records") > 0, floored_percentage("n_missing", "total_records")).alias("pct_missing"))


def device_upload_rows(device_lines: DataFrame):
    """Split devices data lines into five named columns.

    Returns ``(rows, quarantine)``: rows of lines with at least five fields
    (``upload_id, line_no`` and the device columns), and the shorter lines,
    blank lines included, with ``upload_id, line_no, n_fields, value``.
    """
    data = device_lines.where("is_data").select(
        "upload_id", "line_no", "value", split_fields("value").alias("f"))
    ok = F.size("f") >= 5
    rows = data.where(ok).select(
        "upload_id", "line_no", *[field("f", i).alias(n) for i, n in enumerate(DEVICE_COLUMNS)])
    quarantine = data.where(~ok).select(
        "upload_id", "line_no", F.size("f").cast("int").alias("n_fields"), "value")
    return rows, quarantine


# ---- typed device table -------------------------------------------------

def device_rows_report(rows: DataFrame) -> DataFrame:
    """The six-number report over the typed device table (NULL counts as a value)."""
    return rows.agg(
        F.count(F.lit(1)).alias("total_records"),
        present_count("handle").alias("num_uniq_handles"),
        distinct_with_null("device_id").alias("num_unique_deviceid"),
        distinct_with_null("device_type").alias("num_unique_devicetypes"),
        distinct_with_null("device_os").alias("num_unique_deviceos"),
        distinct_with_null("country").alias("num_unique_dev_country"),
    )


def handle_missing_stats(rows: DataFrame) -> DataFrame:
    agg = rows.agg(
        F.count(F.lit(1)).alias("total_records"),
        present_count("handle").alias("n_present"),
        missing_count("handle").alias("n_missing"),
    )
    return agg.withColumn("pct_missing", floored_percentage("n_missing", "total_records"))


def missing_rate_by_upload(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("source_upload_id").agg(
        F.count(F.lit(1)).alias("total_records"), missing_count("handle").alias("n_missing"))
    return agg.withColumn("pct_missing", floored_percentage("n_missing", "total_records"))


def distinct_handle_count(rows: DataFrame) -> DataFrame:
    real = rows.where(is_real_handle("handle"))
    return real.agg(F.count_distinct("handle").alias("n_handles"),
                    F.count(F.lit(1)).alias("n_rows"))


def devices_per_handle(rows: DataFrame) -> DataFrame:
    real = rows.where(is_real_handle("handle"))
    return real.groupBy("handle").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("device_id").alias("n_devices"),
        F.count_distinct("device_type").alias("n_types"),
        F.count_distinct("country").alias("n_countries"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )


def country_device_mix(rows: DataFrame) -> DataFrame:
    return rows.groupBy("country", "device_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("device_id").alias("n_devices"),
        missing_count("handle").alias("n_missing_handle"),
    )


def shared_device_ids(rows: DataFrame) -> DataFrame:
    """Device ids seen under two or more distinct real handles, with those handles sorted."""
    pairs = rows.where(F.col("device_id").isNotNull() & is_real_handle("handle")) \
        .select("device_id", "handle").distinct()
    return pairs.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_handles"),
        F.sort_array(F.collect_list("handle")).alias("handles"),
    ).where(F.col("n_handles") >= 2)


def handle_marker_audit(rows: DataFrame) -> DataFrame:
    """Classify handles by how the substring missing test treats them."""
    h = F.col("handle")
    cls = (F.when(h.isNull(), "null").when(h == "", "empty").when(h == "-1", "marker")
           .when(h.contains("-1"), "contains_marker").otherwise("present"))
    return rows.select(cls.alias("handle_class"), "handle").groupBy("handle_class").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("handle").alias("n_distinct"),
    ).withColumn("counted_missing", F.col("handle_class").isin("null", "marker", "contains_marker"))


def approx_devices_by_country(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("device_id", rsd).alias("n_devices_approx"),
        F.approx_count_distinct(F.when(is_real_handle("handle"), F.col("handle")), rsd)
        .alias("n_handles_approx"),
    )


def missing_handle_rows(rows: DataFrame) -> DataFrame:
    return rows.where(is_missing("handle"))


def present_handle_rows(rows: DataFrame) -> DataFrame:
    return rows.where(~is_missing("handle"))


def recover_missing_handles(rows: DataFrame) -> DataFrame:
    """All rows; where a handle is missing and the device has exactly one real handle elsewhere, that one.

    ``recovered`` marks the repaired rows. Devices with several real handles are
    never guessed. The one row for each device is written before it is joined, so that the
    rows of a very common device can be split over tasks.
    """
    known = rows.where(is_real_handle("handle") & F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.min("handle").alias("only"), F.max("handle").alias("last")).where("only = last").select("device_id", "only")
    known = materialise(known, "known_handles")
    recovered = ~is_real_handle("handle") & F.col("only").isNotNull()
    return rows.join(known, "device_id", "left").withColumn("recovered", recovered).select(
        *(F.when(F.col("recovered"), F.col("only")).otherwise(F.col(c)).alias(c) if c == "handle" else c for c in rows.columns),
        "recovered")


def device_identity_clusters(rows: DataFrame) -> DataFrame:
    """Real handles grouped into clusters linked directly or via shared device ids.

    Handles and device ids form a bipartite graph whose connected components are
    the clusters. Each device is first contracted into a star on its least
    handle (a grouped ``min``, pre-aggregated per task): every handle of the
    device links to that anchor handle. This keeps the components, drops the
    device nodes and halves path lengths, so label propagation needs fewer
    rounds. A component's least handle is its ``cluster_id``; a device belongs
    to the component of its anchor.
    """
    from colcensus.operators.graph import connected_components

    real = rows.where(is_real_handle("handle")).select("handle", "device_id")
    linked = real.where(F.col("device_id").isNotNull())
    # Aggregates are written before they are joined, so that the join of a very
    # common device or a giant cluster can be split over tasks.
    anchors = materialise(linked.groupBy("device_id").agg(F.min("handle").alias("anchor")), "device_anchors")
    edges = linked.join(anchors, "device_id").select(
        F.col("handle").alias("src"), F.col("anchor").alias("dst")) \
        .where(F.col("src") != F.col("dst")).distinct()
    nodes = real.select(F.col("handle").alias("node")).distinct()
    labels = connected_components(edges, nodes)
    n_handles = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_handles"))
    n_devices = anchors.join(labels.withColumnRenamed("node", "anchor"), "anchor") \
        .groupBy("label").agg(F.count(F.lit(1)).alias("n_devices"))
    sized = materialise(n_handles.join(n_devices, "label", "left"), "cluster_sizes")
    return labels.join(sized, "label").select(
        F.col("node").alias("handle"),
        F.col("label").alias("cluster_id"),
        "n_handles",
        F.coalesce("n_devices", F.lit(0)).cast("long").alias("n_devices"))


def normalized_value_report(rows: DataFrame,
                            cols=("device_type", "device_os", "country")) -> DataFrame:
    """How much trimming and lower-casing would merge the values of each column.

    The report's distinct counts compare raw strings, so ``iOS``, ``ios`` and
    ``ios `` are three operating systems. Per column this gives the raw and the
    normalised distinct counts (NULL counted as one value, as in the report),
    how many raw values merge away, and how many rows normalisation changes.
    Cells are first reduced to ``(column, raw value)`` groups, which Spark
    pre-aggregates inside each map task; the per-column counts then run over
    one row per distinct value.
    """
    cells = rows.select(*cols).unpivot([], list(cols), "column_name", "raw")
    norm = F.lower(F.trim("raw"))
    values = cells.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n_rows")) \
        .withColumn("normalized", norm)
    changed = F.col("raw").isNotNull() & (F.col("raw") != F.col("normalized"))
    out = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct_raw"),
        (F.count_distinct("normalized")
         + F.max(F.col("normalized").isNull().cast("long"))).alias("n_distinct_normalized"),
        F.coalesce(F.sum(F.when(changed, F.col("n_rows"))), F.lit(0)).alias("n_rows_changed"),
    )
    return out.select(
        "column_name", "n_distinct_raw", "n_distinct_normalized",
        (F.col("n_distinct_raw") - F.col("n_distinct_normalized")).alias("n_values_merged"),
        "n_rows_changed")
