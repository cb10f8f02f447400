"""License texts in documents, found by diagonal voting.

Every run of three words of a document is hashed and joined with the runs of
the license phrases. A match is a point (place in document, place in phrase);
matches of one copied phrase lie on one diagonal, the difference of the two.
Matches are counted by diagonal, and neighbouring diagonals are added up, which
bridges inserted or missing words. ``exact`` phrases need all runs on one diagonal.
For the others, ``VOTES`` of the runs only propose a span, since one changed word
breaks three runs. The phrase counts as found if the span holds at least ``COVERAGE``
of its words in their order, and the words that tell its license from others.

A-Z count as lower case; ASCII digits, letters and all characters beyond ASCII
make words. Only Spark's own functions are used. NULL is an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = 3
VOTES, COVERAGE = 0.2, 0.8
#: Diagonals this far apart belong to one copy.
SLACK = 3

#: Phrases that name a license by themselves: label, words.
EXACT = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
_GPL = "gnu general public license"
_NOTICE = _GPL + " as published by the free software foundation either version"
#: Longer phrases of license texts, which may be changed a little, but for the words in ``TELLING``.
LOOSE = (
    ("gpl-3", _GPL + " version 3"),
    ("gpl-2", _GPL + " version 2"),
    ("gpl-3", _NOTICE + " 3 of the license or at your option any later version"),
    ("gpl-2", _NOTICE + " 2 of the license or at your option any later version"),
    ("gpl-3", _NOTICE + " 3"),
    ("gpl-2", _NOTICE + " 2"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
)
#: Words kept on each side of a match; no phrase reaches further.
REACH = max(len(phrase.split()) for _, phrase in EXACT + LOOSE) + SLACK
TELLING = {"gpl-3": "general version 3", "gpl-2": "general version 2", "mpl-2": "mozilla 2"}


def words_of(text: Column) -> Column:
    """The words of a text. Two letters whose lower case would be ASCII are swapped for another letter first."""
    plain = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ß")), F.lit("İ"), F.lit("ß"))
    return F.array_remove(F.split(F.lower(plain), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _phrase_runs(spark: SparkSession) -> DataFrame:
    """One row for each run of each phrase."""
    rows = [(k, label, exact, len(words) - RUN + 1, at, words[at:at + RUN], words, TELLING.get(label, "").split())
            for k, (label, phrase, exact) in enumerate([(*x, True) for x in EXACT] + [(*x, False) for x in LOOSE])
            for words in [phrase.split()] for at in range(len(words) - RUN + 1)]
    return spark.createDataFrame(rows, "phrase int, label string, exact boolean, runs int, at int, run array<string>, "
                                 "phrase_words array<string>, telling array<string>").withColumn(
        "hash", F.xxhash64(*(F.get("run", F.lit(k)) for k in range(RUN))))


def _in_order(phrase: Column, span: Column) -> Column:
    """The most words of ``phrase`` that ``span`` holds in the same order."""
    def next_row(row: Column, word: Column) -> Column:
        def cell(new: Column, at: Column) -> Column:
            both = F.get(row, at - 1) + (F.get(span, at - 1) == word).cast("int")
            return F.array_append(new, F.greatest(F.get(row, at), F.element_at(new, -1), both))

        return F.aggregate(F.sequence(F.lit(1), F.size(span)), F.array(F.lit(0)), cell)

    return F.element_at(F.aggregate(phrase, F.array_repeat(F.lit(0), F.size(span) + 1), next_row), -1)


def scan(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` of each document.

    ``n_base`` counts the places of exact phrases, from word ``first_word`` to
    ``last_word``; ``labels`` has those of the other phrases too. ``score`` is the
    greatest share of a phrase that matched: of its words in a proposed span, else of its runs.
    """
    document = ["row", "doc_id", "n_words"]
    phrases = _phrase_runs(documents.sparkSession)
    known = [r.hash for r in phrases.select("hash").distinct().collect()]  # a fixed list
    split = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))

    def run_hash(place: Column) -> Column:
        return F.xxhash64(*(F.get("words", place + k) for k in range(RUN)))

    # Runs that no phrase has can't match, so only the others become rows, each with the words around it.
    places = F.when(F.size("words") >= RUN, F.filter(F.sequence(F.lit(0), F.size("words") - RUN), lambda i: run_hash(i).isin(known)))
    start = F.greatest(F.col("place") - REACH, F.lit(0))
    points = split.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.explode_outer(F.transform(
        places, lambda i: F.struct(i.alias("place"), run_hash(i).alias("hash"), F.slice(
            "words", F.greatest(i - REACH, F.lit(0)) + 1, 2 * REACH).alias("near")))).alias("point")).select(*document, "point.*")
    same = F.slice("near", F.col("place") - start + 1, RUN) == F.col("run")
    begin = F.greatest(F.col("place") - F.col("at") - SLACK, F.lit(0))
    around = F.slice("near", begin - start + 1, F.col("place") - F.col("at") + F.size("phrase_words") + SLACK - begin)
    matched = points.join(F.broadcast(phrases), "hash", "left").select(
        *document, *(F.when(same, F.col(c)).alias(c) for c in ("phrase", "label", "exact", "runs")),
        F.when(same, F.col("place") - F.col("at")).cast("long").alias("diagonal"),
        *(F.when(same & ~F.col("exact"), x).alias(name) for name, x in (
            ("span", around), ("phrase_words", F.col("phrase_words")), ("telling", F.col("telling")))))
    proposal = ["span", "phrase_words", "telling"]  # equal on a diagonal; as keys they keep the aggregate hashed
    diagonals = matched.groupBy(*document, "phrase", "label", "exact", "runs", "diagonal", *proposal).agg(F.count("phrase").alias("n"))

    near = Window.partitionBy("row", "phrase").orderBy("diagonal").rangeBetween(0, SLACK)
    share = F.when(F.col("exact"), F.col("n")).otherwise(F.sum("n").over(near)) / F.col("runs")
    votes = diagonals.withColumn("votes", F.least(share, F.lit(1.0)))
    proposed = ~F.col("exact") & (F.col("votes") >= VOTES)
    voted = votes.withColumn("share", F.when(
        proposed, _in_order(F.col("phrase_words"), F.col("span")) / F.size("phrase_words")).otherwise(F.col("votes")))
    telling = _in_order(F.col("telling"), F.col("span")) == F.size("telling")
    base = F.col("exact") & (F.col("share") == 1)
    found = F.when(F.col("exact"), base).otherwise(proposed & (F.col("share") >= COVERAGE) & telling)
    listed = [F.concat_ws(",", F.sort_array(F.collect_set(F.when(x, F.col("label"))))) for x in (base, found)]
    return voted.groupBy(*document).agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("diagonal"))).alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).alias("last_word"), listed[0].alias("base_labels"),
        listed[1].alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")
