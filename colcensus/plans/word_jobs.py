"""Jobs over text uploads: tokens, word counts and their renderings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colcensus.operators import words as W
from colcensus.operators.sketches import heavy_hitters
from colcensus.plans.outputs import run_folder, upload_side_tables, write_and_reload
from colcensus.plans.sql_common import TEXT_TOKENS
from colcensus.sinks.render import write_text_per_group
from colcensus.sources.tables import read_table
from colcensus.sources.uploads import text_lines


def _text_lines(spark: SparkSession, data_dir: str, job: str = "text_lines") -> DataFrame:
    uploads, lines = read_table(spark, data_dir, "uploads"), read_table(spark, data_dir, "upload_lines")
    firsts = upload_side_tables(spark, uploads, lines, run_folder(spark, job), firsts=True)
    return text_lines(uploads, lines, firsts)


def count_upload_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per text upload, written keyed by upload and returned from the table."""
    counts = W.word_count(_text_lines(spark, data_dir))
    return write_and_reload(spark, counts, f"{run_folder(spark, 'count_upload_words')}/counts",
                            sort_by=("upload_id", "word"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token of every text-upload line, with its position."""
    return W.tokenize(_text_lines(spark, data_dir)).select("upload_id", "line_no", "token_pos", "word")


def global_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts over all text uploads, with the number of uploads using each token."""
    return W.global_word_count(W.word_count(_text_lines(spark, data_dir)))


def top_words_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent non-empty tokens of each text upload."""
    return W.top_words(W.word_count(_text_lines(spark, data_dir)), k=10)


def upload_vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text upload: lines, blank lines, tokens, empty tokens, vocabulary and longest line."""
    return W.vocabulary_stats(_text_lines(spark, data_dir))


def non_ascii_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with non-ASCII characters, their counts and whether they are in NFC form."""
    counts = W.word_count(_text_lines(spark, data_dir), by=())
    return W.non_ascii_words(counts)


def word_count_casefold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts keyed by case-folded NFC form; punctuation stays part of the token."""
    counts = W.word_count(_text_lines(spark, data_dir), by=())
    return W.word_count_casefold(counts)


def word_count_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text upload's word counts as one JSON object with sorted keys, as the job stores it."""
    lines = _text_lines(spark, data_dir)
    with_lines = lines.select("upload_id").distinct()
    return W.word_count_json(W.word_count(lines), with_lines)


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word: count`` lines per text upload, also written as text with one folder per upload.

    The returned rows are not read back from the text, where a carriage return
    inside a token would end a line.
    """
    out = run_folder(spark, "word_count_lines")
    lines = write_and_reload(spark, W.format_counts(W.word_count(_text_lines(spark, data_dir))), f"{out}/table")
    write_text_per_group(lines, f"{out}/lines", "upload_id")
    return lines


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent non-empty tokens from a bounded-error summary."""
    tokens = W.tokenize(_text_lines(spark, data_dir), keep=()).where(F.col("word") != "")
    return heavy_hitters(tokens, k=100, epsilon=0.0001)


# ---- reference SQL (DuckDB) stating each job's result --------------------

COUNT_UPLOAD_WORDS_SQL = f"""WITH {TEXT_TOKENS}
SELECT upload_id, word, count(*) AS cnt FROM tokens GROUP BY upload_id, word"""

TOKENIZE_LINES_SQL = f"""WITH {TEXT_TOKENS}
SELECT upload_id, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS token_pos, unnest(t) AS word
FROM (SELECT upload_id, line_no, string_split(value, ' ') AS t FROM tlines)"""

GLOBAL_WORD_COUNT_SQL = f"""WITH {TEXT_TOKENS}
SELECT word, count(*) AS cnt, count(DISTINCT upload_id) AS n_uploads FROM tokens GROUP BY word"""

TOP_WORDS_PER_UPLOAD_SQL = f"""WITH {TEXT_TOKENS},
c AS (SELECT upload_id, word, count(*) AS cnt FROM tokens WHERE word <> '' GROUP BY upload_id, word),
r AS (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY cnt DESC, word) AS rk FROM c)
SELECT upload_id, CAST(rk AS INTEGER) AS rank, word, cnt FROM r WHERE rk <= 10"""

UPLOAD_VOCABULARY_STATS_SQL = f"""WITH {TEXT_TOKENS},
l AS (SELECT upload_id, count(*) AS n_lines, count(*) FILTER (WHERE value = '') AS n_blank,
             CAST(max(length(value)) AS INTEGER) AS max_line_chars FROM tlines GROUP BY upload_id),
t AS (SELECT upload_id, count(*) AS n_tokens, count(*) FILTER (WHERE word = '') AS n_empty_tokens,
             count(DISTINCT word) AS n_distinct FROM tokens GROUP BY upload_id)
SELECT upload_id, n_lines, n_blank, n_tokens, n_empty_tokens, n_distinct, max_line_chars
FROM l JOIN t USING (upload_id)"""

NON_ASCII_WORDS_SQL = f"""WITH {TEXT_TOKENS}
SELECT word, count(*) AS cnt, nfc_normalize(word) = word AS is_nfc FROM tokens
WHERE regexp_matches(word, '[^\\x00-\\x7F]') GROUP BY word"""

WORD_COUNT_JSON_SQL = f"""WITH {TEXT_TOKENS},
c AS (SELECT upload_id, word, count(*) AS cnt FROM tokens GROUP BY upload_id, word)
SELECT upload_id, CAST(to_json(map(list(word ORDER BY word), list(cnt ORDER BY word))) AS VARCHAR) AS result
FROM c GROUP BY upload_id"""

WORD_COUNT_LINES_SQL = f"""WITH {TEXT_TOKENS}
SELECT upload_id, word || ': ' || CAST(count(*) AS VARCHAR) AS line FROM tokens GROUP BY upload_id, word"""
