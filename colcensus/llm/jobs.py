"""Jobs over a folder of tables: each applies one operator of this package to all ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colcensus.llm import (
    alignment, decontamination, fingerprints, license_scan, merkle, near_duplicates, personal_data, quality,
    repeated_passages, sentencepiece_codec, sharding, token_counts, toxicity,
)
from colcensus.session import materialise, work_dir
from colcensus.sources.tables import read_table


def held_out() -> "F.Column":
    """Whether a labelled row is kept from training: a fifth of all, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; rows marked ``held_out`` can measure how well that works."""
    model = toxicity_model(spark, data_dir)
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_ids(spark: SparkSession, data_dir: str, model_file: str = None) -> DataFrame:
    """Encode every document into pieces and decode it again, with digests of both to compare runs by."""
    model = sentencepiece_codec.read_model(model_file or _tokenizer_file("piece_bpe_32k.model"))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", sentencepiece_codec.encode(F.col("text"), model).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(sentencepiece_codec.decode(F.col("ids"), model), 256).alias("decoded_sha256"))


def unigram_token_counts(spark: SparkSession, data_dir: str, model_file: str = None) -> DataFrame:
    """Count every document's tokens under a unigram model, to size a training run."""
    model = sentencepiece_codec.read_model(model_file or _tokenizer_file("piece_bpe_32k.model"))
    return read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        token_counts.count_tokens(F.col("text"), model).alias("n_tokens"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Deal all documents to shards of near-equal bytes, each document with a place in its shard."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    slotted = sharding.with_slots(records, "doc_id", "text_crc32")
    sizes = sharding.slot_sizes(slotted)
    maps = work_dir(spark, "shard_maps")
    sharding.save_map(spark, maps, 1, sizes, sharding.assign(sizes, shards))
    placed = sharding.place(slotted, sharding.read_map(spark, maps, 1), "doc_id", "text_crc32")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item that the document holds."""
    found = decontamination.find_items(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return read_table(spark, data_dir, "documents").select("doc_id", F.explode(found).alias("hit")).select(
        "doc_id", "hit.item_id", "hit.score", "hit.overlap")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles are at least 85 % the same; one of each group is marked as kept."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"),
                                           near_duplicates.Likeness(words=3, percent=85))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every string of 200 bytes that occurs twice out of all documents, and report what is left of each."""
    return repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"), with_text=False).drop("text").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy whose second half comes from the next document.

    ``near_edited`` and ``near_next`` show how well fingerprints tell a changed
    copy from another text. Documents whose id is divisible by 100 also look up
    how many documents, themselves included, lie within the search radius.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    key = ["stretch", "row", "doc_id", "place", "next_place", "n_chars", "edited_sha256"]
    both = fingerprints.with_next(read_table(spark, data_dir, "documents")).withColumn("edited", edited).select(
        "*", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    sides = both.select(*key, F.posexplode(F.array("text", "edited")).alias("side", "text"))
    own, changed = F.col("side") == 0, F.col("side") == 1
    prints = materialise(
        fingerprints.fingerprints(sides, *key, "side").groupBy(*key).agg(
            *(F.max(F.when(side, F.col(part))).alias(name) for side, part, name in (
                (own, "high", "high"), (own, "low", "low"), (changed, "high", "edited_high"), (changed, "low", "edited_low")))),
        "document_fingerprints")
    following = prints.select(F.col("place").alias("next_place"), F.col("high").alias("next_high"),
                              F.col("low").alias("next_low")).dropDuplicates(["next_place"])
    halves = F.col("high"), F.col("low")
    asks = prints.where("doc_id % 100 = 0")
    copies = prints.groupBy(F.col("high").alias("other_high"), F.col("low").alias("other_low")).count()
    near = fingerprints.within(asks, prints).join(copies, ["other_high", "other_low"]).groupBy("high", "low").agg(
        F.sum("count").alias("n_within"))
    counted = asks.select("stretch", "row", *halves).join(near, ["high", "low"]).select("stretch", "row", "n_within")
    return prints.join(following, "next_place").join(counted, ["stretch", "row"], "left").select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(*halves).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_high"), F.col("edited_low")).alias("edited_fingerprint"),
        fingerprints.likeness(*halves, F.col("edited_high"), F.col("edited_low")).alias("near_edited"),
        fingerprints.likeness(*halves, F.col("next_high"), F.col("next_low")).alias("near_next"), "n_within")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license phrases in every document."""
    return license_scan.scan(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document: counts of checked finds by kind, and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find(documents, personal_data.fit(documents)).select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.KINDS),
        personal_data.all_checked().alias("checked"), "added")
    return found.select(
        "doc_id", *(f"n_{k}" for k in personal_data.KINDS), F.sha2(personal_data.as_text(F.col("checked")), 256).alias("base_sha256"),
        personal_data.as_text(F.array_sort(F.concat("checked", "added"))).alias("spans"))


def merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest every document into one tree per language and one root, and prove that tampering shows.

    Where 7 divides the checksum of the id, the document's ``n_chars`` is read as
    one too high; ``folded_root`` is what its proof then leads to.
    """
    def digest(n_chars: F.Column) -> F.Column:
        return merkle.record_digest(*map(F.col, ("doc_id", "source", "lang")), n_chars, F.col("text"))

    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", digest(F.col("n_chars")).alias("digest"),
        F.when(tampered, digest(F.col("n_chars").cast("long") + 1)).alias("changed"))
    folded = merkle.fold(F.coalesce("changed", "digest"), F.col("witness"))
    return merkle.manifest(leaves, "lang", "doc_id").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(merkle.siblings(F.col("witness")), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; a third of all rows is ``held_out`` from the labels and can measure how well that works."""
    kept = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit(documents, read_table(spark, data_dir, "labels").where(~kept))
    scored = documents.select("doc_id", F.coalesce(kept, F.lit(False)).alias("held_out"),
                              quality.score(F.col("text"), quality.share_model(spark.sparkContext, model)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level and the piece vocabulary over all documents, to see where one could take over from the other."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    model = sentencepiece_codec.read_model(_tokenizer_file("piece_bpe_32k.model"))
    return alignment.align(read_table(spark, data_dir, "documents"), byte_level, model).documents
