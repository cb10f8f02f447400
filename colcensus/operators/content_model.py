"""A learned check of what each upload holds: delimited rows or free text.

Uploads are profiled or word-counted according to their name (``*.csv`` is
delimited), but names and declared types are often wrong: a devices export with
no extension is counted as text, a note saved as ``.csv`` fails the profile.
This module trains a logistic-regression model (Spark MLlib) that predicts from
an upload's content whether it is delimited, and applies it to every upload so
the ones whose name disagrees with their content can be routed or reviewed.

The model works on one row per upload. Line-level statistics - length, commas,
spaces, digits, letters, blank lines - are reduced per upload by a grouped
aggregate that Spark pre-aggregates inside each map task, so a single upload
holding a large share of all lines adds one partial row per task, not a hot
shuffle partition, and the training set is bounded by the number of uploads
rather than the number of lines. Uploads are split into training and held-out
sets by a hash of their id, which is stable across task retries and re-runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colcensus.functions.fields import strip_trailing_cr
from colcensus.sources.uploads import is_delimited_name

FEATURES = (
    "log_lines",
    "mean_commas",
    "sd_commas",
    "comma_line_share",
    "space_share",
    "digit_share",
    "letter_share",
    "blank_share",
    "log_mean_length",
)

# Share of uploads, by hash of the id, used for training; the rest is held out.
TRAIN_PERCENT = 80


def _count_of(value, pattern: str):
    """Number of characters of ``value`` matching the regex character class ``pattern``."""
    return F.length(value) - F.length(F.regexp_replace(value, pattern, ""))


def _count_char(value, char: str):
    """Number of occurrences of the single character ``char`` in ``value``."""
    return F.length(value) - F.length(F.replace(value, F.lit(char), F.lit("")))


def content_features(lines: DataFrame) -> DataFrame:
    """One row per upload with lines: ``upload_id, n_lines`` and the model's features."""
    value = strip_trailing_cr("value")
    per_line = lines.select("upload_id", "value").select(
        "upload_id",
        F.length(value).alias("n_chars"),
        _count_char(value, ",").alias("n_commas"),
        _count_char(value, " ").alias("n_spaces"),
        _count_of(value, "[0-9]").alias("n_digits"),
        _count_of(value, r"\p{L}").alias("n_letters"),
    )
    agg = per_line.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("n_chars").alias("chars"),
        F.avg("n_commas").alias("mean_commas"),
        F.coalesce(F.stddev_pop("n_commas"), F.lit(0.0)).alias("sd_commas"),
        F.avg((F.col("n_commas") > 0).cast("double")).alias("comma_line_share"),
        F.sum("n_spaces").alias("spaces"),
        F.sum("n_digits").alias("digits"),
        F.sum("n_letters").alias("letters"),
        F.avg((F.col("n_chars") == 0).cast("double")).alias("blank_share"),
    )
    chars = F.greatest(F.col("chars"), F.lit(1)).cast("double")
    return agg.select(
        "upload_id",
        "n_lines",
        F.log1p("n_lines").alias("log_lines"),
        "mean_commas",
        "sd_commas",
        "comma_line_share",
        (F.col("spaces") / chars).alias("space_share"),
        (F.col("digits") / chars).alias("digit_share"),
        (F.col("letters") / chars).alias("letter_share"),
        "blank_share",
        F.log1p(F.col("chars") / F.col("n_lines")).alias("log_mean_length"),
    )


def labelled_uploads(uploads: DataFrame, features: DataFrame) -> DataFrame:
    """Every upload with its declared kind, its split and (if it has lines) its features."""
    in_train = (F.abs(F.xxhash64("upload_id")) % 100) < TRAIN_PERCENT
    return uploads.select(
        "upload_id", "object_name", "mime_type",
        is_delimited_name("object_name").alias("declared_delimited"),
        F.when(in_train, "train").otherwise("test").alias("split"),
    ).join(features, "upload_id", "left")


def fit_content_model(training: DataFrame, reg_param: float = 0.1) -> PipelineModel:
    """Fit scaler and logistic regression on rows with features and ``declared_delimited``."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=100, family="binomial"),
    ]
    data = training.select(*FEATURES, F.col("declared_delimited").cast("double").alias("label"))
    return Pipeline(stages=stages).fit(data)


def apply_content_model(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Score every upload with features; uploads without lines keep NULL predictions.

    Columns ``upload_id, object_name, mime_type, n_lines, declared_delimited,
    split, p_delimited, predicted_delimited, name_matches_content``.
    """
    has_lines = labelled.where(F.col("n_lines").isNotNull())
    scored = model.transform(has_lines).select(
        "upload_id", vector_to_array("probability")[1].alias("p_delimited"))
    out = labelled.join(scored, "upload_id", "left")
    predicted = F.col("p_delimited") >= 0.5
    return out.select(
        "upload_id", "object_name", "mime_type", "n_lines", "declared_delimited", "split",
        "p_delimited",
        predicted.alias("predicted_delimited"),
        (predicted == F.col("declared_delimited")).alias("name_matches_content"),
    )


def content_kind_model(uploads: DataFrame, lines: DataFrame, features: DataFrame = None):
    """Train on the training uploads and score all of them.

    Returns ``(scores, model)``; ``model`` is None (and every prediction NULL)
    when no training upload has lines. ``features`` from :func:`content_features`
    may be passed in already written, since training reads it several times.
    """
    if features is None:
        features = content_features(lines)
    labelled = labelled_uploads(uploads, features)
    training = labelled.where((F.col("split") == "train") & F.col("n_lines").isNotNull())
    if training.limit(1).count() == 0:
        empty = labelled.select(
            "upload_id", "object_name", "mime_type", "n_lines", "declared_delimited", "split",
            F.lit(None).cast("double").alias("p_delimited"),
            F.lit(None).cast("boolean").alias("predicted_delimited"),
            F.lit(None).cast("boolean").alias("name_matches_content"))
        return empty, None
    model = fit_content_model(training)
    return apply_content_model(model, labelled), model


def held_out_accuracy(scores: DataFrame) -> DataFrame:
    """Accuracy of the predictions per split, over uploads with lines."""
    scored = scores.where(F.col("p_delimited").isNotNull())
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.avg(F.col("name_matches_content").cast("double")).alias("accuracy"))
