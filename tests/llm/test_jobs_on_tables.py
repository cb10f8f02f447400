"""Every job over a folder of tables and every pipeline stage, against plain versions on small rows.

All texts, addresses and numbers are made up for these tests.
"""

import hashlib
import os
import random
import re
import struct
import zlib

import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from colcensus.llm import jobs
from tests.llm.test_text_operators import ODD_TEXTS, prose

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, row int"
ITEM = prose(700, 45) + ". " + prose(701, 8) + "."
JOBS = [jobs.toxicity_scores, jobs.unigram_token_counts, jobs.document_fingerprints, jobs.document_licenses,
        jobs.near_duplicate_documents, jobs.personal_data_spans, jobs.document_shards, jobs.repeated_passage_removal,
        jobs.benchmark_leaks, jobs.sentencepiece_ids]


def made_texts():
    r = random.Random(8)
    parts = ["a.b@c.example", "@", ".", " ", "10.1.2.3", "999.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 555-0100",
             "+", "7", "é", "🙂", "-", " under the MIT license", " apache license, version 2 ", "CC-BY-NC", " cc by", "\n"]
    texts = ODD_TEXTS + ["".join(r.choices(parts, k=r.randint(1, 25))) for _ in range(80)]
    shared = prose(600, 60)
    texts += [prose(k, 40) + shared[r.randint(0, 50):] + prose(k + 50, 40) for k in range(8)]
    return texts + [prose(1, 90), prose(1, 90), prose(2, 100) + " " + ITEM + " " + prose(3, 100)]


def write_tables(spark, folder, texts):
    documents = [(k * 10, t, "en", None, None, "x", 1) for k, t in enumerate(texts)]
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(k * 10, k % 2, 0) for k in range(len(texts))]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(5, ITEM), (6, prose(800, 50)), (None, None)] if texts else []
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts():
    """The texts by id."""
    return {k * 10: t for k, t in enumerate(made_texts())}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory, texts):
    return write_tables(spark, tmp_path_factory.mktemp("tables"), list(texts.values()))


def by_id(rows, *columns):
    found = rows.select("doc_id", *columns).collect()
    assert len({r.doc_id for r in found}) == len(found)
    return {r.doc_id: tuple(r)[1:] for r in found}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def fingerprint(text):
    words, low = re.split(r"\s+", text, flags=re.ASCII), []
    for k in range(len(words)):
        value = 42
        for word in words[k:k + 2]:
            value = xxhash.xxh64(word.encode(), seed=value).intdigest()
        low.append(value)
    high = [xxhash.xxh64(struct.pack("<Q", v), seed=42).intdigest() for v in low]
    return "".join(f"{sum(1 << i for i in range(64) if 2 * sum(v >> i & 1 for v in side) > len(side)):016x}" for side in (high, low))


def bits_apart(a, b):
    return (int(a, 16) ^ int(b, 16)).bit_count()


def test_fingerprints(spark, data, texts):
    ids, expected = sorted(texts), {}
    own = {i: fingerprint(texts[i] or "") for i in ids}
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[i] or "", len(texts[i] or "") // 2
        edited = text[:len(text) - half] + (texts[following] or "")[:half]
        changed = fingerprint(edited)
        expected[i] = (len(text), sha(edited), own[i], changed, 1 - bits_apart(own[i], changed) / 128,
                       1 - bits_apart(own[i], own[following]) / 128,
                       None if i % 100 else sum(bits_apart(own[i], x) <= 10 for x in own.values()))
    assert by_id(jobs.document_fingerprints(spark, data), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next", "n_within") == expected


def test_licenses(spark, data, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    expected = {}
    for i, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        expected[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
    assert sum(x[1] for x in expected.values()) > 20
    assert by_id(jobs.document_licenses(spark, data), "n_words", "n_base", "first_word", "last_word", "base_labels") == expected


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, data, texts):
    def digits(found):
        return re.sub("[^0-9]", "", found)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    expected, spans = {}, {}
    for i, text in texts.items():
        found = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if holds(m[0])] for k, (p, holds) in kinds.items()}
        spans[i] = [s for own in found.values() for s in own]
        expected[i] = (*map(len, found.values()), sha(",".join(spans[i])))
    result = jobs.personal_data_spans(spark, data).cache()
    assert by_id(result, "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected
    assert all(set(spans[i]) <= set(found.split(",")) for i, (found,) in by_id(result, "spans").items())


def test_shards(spark, data, texts):
    rows = jobs.document_shards(spark, data, shards=4).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    shards = [[r for r in rows if r.shard == k] for k in range(4)]
    assert sum(map(len, shards)) == len(texts)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards)
    held = [sum(r["size"] for r in own) for own in shards]
    assert max(held) - min(held) <= 2 * max(r["size"] for r in rows)


def test_repeated_passages(spark, data, texts):
    raw, seen, expected = {i: (t or "").encode() for i, t in texts.items()}, {}, {}
    for own in raw.values():
        for k in range(len(own) - 199):
            seen[own[k:k + 200]] = seen.get(own[k:k + 200], 0) + 1
    for i, own in raw.items():
        gone = {p for k in range(len(own) - 199) if seen[own[k:k + 200]] > 1 for p in range(k, k + 200)}
        expected[i] = (len(own), len(gone), sum(p - 1 not in gone for p in gone), sha(bytes(c for k, c in enumerate(own) if k not in gone)))
    assert by_id(jobs.repeated_passage_removal(spark, data), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_pieces_and_token_counts(spark, data, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = {i: library.encode(t or "") for i, t in texts.items()}
    assert by_id(jobs.sentencepiece_ids(spark, data), "n_tokens", "ids_sha256", "decoded_sha256") == {
        i: (len(x), sha(",".join(map(str, x))), sha(library.decode(x))) for i, x in ids.items()}
    counts = by_id(jobs.unigram_token_counts(spark, data), "n_chars", "n_tokens")
    assert {i: n for i, (n, _) in counts.items()} == {i: len(t or "") for i, t in texts.items()}


def test_scores_leaks_and_copies(spark, data, texts):
    scores = by_id(jobs.toxicity_scores(spark, data), "held_out", "score", "predicted")
    assert {i: x[0] for i, x in scores.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all(0 <= s <= 1 and p == (s >= 0.5) for _, s, p in scores.values())
    last = max(texts)
    assert [(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, data).collect()] == [(last, 5)]
    groups = by_id(jobs.near_duplicate_documents(spark, data), "component_id", "kept")
    assert groups[last - 10] == (last - 20, False) and groups[last - 20] == (last - 20, True)


def test_pipeline_stages(spark, data, texts):
    documents = spark.read.parquet(f"{data}/documents.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, documents, data)
        assert name == "sentencepiece" or rows.columns == documents.columns
        after[name] = {r.doc_id: r for r in rows.collect()}
    last = max(texts)
    assert set(after["toxicity"]) == set(texts)  # no text is labelled as toxic
    assert last - 10 not in after["near_duplicates"] and last - 20 in after["near_duplicates"]
    assert set(after["benchmark_decontamination"]) == set(texts) - {last}
    assert set(after["personal_data"]) == set(after["sentencepiece"]) == set(texts)
    assert not any("b@c.example" in (r.text or "") for r in after["personal_data"].values())


def test_empty_tables(spark, tmp_path):
    data = write_tables(spark, tmp_path, [])
    for job in JOBS:
        assert job(spark, data).count() == 0
    documents = spark.read.parquet(f"{data}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, data).count() == 0
