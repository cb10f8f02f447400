"""Word counts of text uploads and the reports built on them.

Tokens are exploded with built-in ``split``/``posexplode`` and counted with a
grouped aggregate keyed by ``(upload_id, word)``; Spark combines counts inside
each map task, so frequent words and very large uploads cost one row per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colcensus.functions.text import casefold_key, has_non_ascii, nfc, split_tokens
from colcensus.sources.uploads import text_lines


def tokenize(lines: DataFrame, col: str = "value", keep=("upload_id", "line_no")) -> DataFrame:
    """One row per space-separated token: ``*keep, token_pos, word``."""
    return lines.select(*keep, F.posexplode(split_tokens(col)).alias("token_pos", "word")) \
        .withColumn("token_pos", F.col("token_pos").cast("int"))


def word_count(lines: DataFrame, col: str = "value", by=("upload_id",)) -> DataFrame:
    """Occurrences of every token, per ``by`` group: ``*by, word, cnt``."""
    tokens = lines.select(*by, F.explode(split_tokens(col)).alias("word"))
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def count_upload_words(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Word counts per text upload, the empty token included."""
    return word_count(text_lines(uploads, lines))


def global_word_count(per_upload: DataFrame) -> DataFrame:
    """Counts over all uploads together, with the number of uploads using each token."""
    return per_upload.groupBy("word").agg(
        F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("n_uploads"))


def top_words(counts: DataFrame, k: int = 10, by=("upload_id",)) -> DataFrame:
    """The ``k`` most frequent non-empty tokens per group, ties by word.

    ``row_number() <= k`` lets Spark keep only the local top ``k`` of each group
    inside every task before the shuffle, so no group is sorted whole.
    """
    ranked = counts.where(F.col("word") != "").withColumn(
        "rank", F.row_number().over(
            Window.partitionBy(*by).orderBy(F.col("cnt").desc(), F.col("word").asc())))
    return ranked.where(F.col("rank") <= k).select(
        *by, F.col("rank").cast("int").alias("rank"), "word", "cnt")


def vocabulary_stats(lines: DataFrame) -> DataFrame:
    """Per text upload: lines, blank lines, tokens, empty tokens, vocabulary, longest line.

    Line statistics and the vocabulary come from two aggregates over the same
    lines; the vocabulary is counted from the per-(upload, word) counts.
    """
    per_line = lines.select(
        "upload_id", "value",
        (F.col("value") == "").alias("blank"),
        F.length("value").alias("chars"),
        F.size(split_tokens("value")).alias("n_tok"),
    )
    line_stats = per_line.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("blank").alias("n_blank"),
        F.sum("n_tok").alias("n_tokens"),
        F.max("chars").cast("int").alias("max_line_chars"),
    )
    counts = word_count(lines)
    vocab = counts.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("word") == "", F.col("cnt"))), F.lit(0)).alias("n_empty_tokens"),
    )
    return line_stats.join(vocab, "upload_id").select(
        "upload_id", "n_lines", "n_blank", "n_tokens", "n_empty_tokens", "n_distinct",
        "max_line_chars")


def non_ascii_words(global_counts: DataFrame) -> DataFrame:
    """Tokens holding non-ASCII characters, with counts and whether they are NFC."""
    w = global_counts.where(has_non_ascii("word"))
    return w.select("word", "cnt", (F.col("word") == nfc("word")).alias("is_nfc"))


def word_count_casefold(global_counts: DataFrame) -> DataFrame:
    """Counts keyed by NFC + full case folding; punctuation stays attached.

    The Python helper runs once per distinct token (Arrow batches), not per
    occurrence, because it is applied after the exact counts are aggregated.
    """
    w = global_counts.where(F.col("word") != "").withColumn("key", casefold_key("word"))
    return w.groupBy("key").agg(
        F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("n_forms")
    ).withColumnRenamed("key", "word")


def word_count_json(counts: DataFrame, uploads_with_lines: DataFrame) -> DataFrame:
    """One JSON object per upload mapping every token to its count, keys sorted.

    The object is a single value, so the whole vocabulary of one upload is
    gathered into the task that renders it; the text lines never are.
    """
    objs = counts.groupBy("upload_id").agg(
        F.to_json(F.map_from_entries(F.sort_array(F.collect_list(F.struct("word", "cnt")))))
        .alias("result"))
    return uploads_with_lines.join(objs, "upload_id", "left").select(
        "upload_id", F.coalesce("result", F.lit("{}")).alias("result"))


def format_counts(counts: DataFrame, by=("upload_id",)) -> DataFrame:
    """``word: count`` text lines, as the word-count job prints them."""
    return counts.select(*by, F.concat(F.col("word"), F.lit(": "), F.col("cnt").cast("string"))
                         .alias("line"))
