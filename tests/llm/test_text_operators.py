"""The text operators on small rows that the tests make up: copies, personal data and insults are invented."""

import os
import random
import time
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from colcensus.llm import (
    decontamination, fingerprints, license_scan, near_duplicates, personal_data, repeated_passages,
    sentencepiece_codec, sharding, token_counts, toxicity,
)

SCHEMA = "doc_id bigint, text string, row string, words array<string>, score double"
ODD_TEXTS = [None, "", " ", "  a  b ", "a\nb\tc\r\n", "ﬁ é １２ ™ 🙂", "\x00", " " * 75 + "🙂", "aaaaaaa " * 9, "漢字" * 50]


@pytest.fixture(scope="module")
def model():
    return sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def table(spark, texts, first=0):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(first + k, t, "x", None, None) for k, t in enumerate(texts)], SCHEMA)


def prose(seed, words=120):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(words))


def test_encoding_equals_the_library_and_decoding_gives_the_text_back(spark, model):
    r = random.Random(1)
    texts = ODD_TEXTS + ["".join(r.choice("ab the ing.,\n1é🙂▁") for _ in range(r.randint(1, 60))) for _ in range(300)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = (table(spark, texts).withColumn("ids", sentencepiece_codec.encode(F.col("text"), model))
            .withColumn("back", sentencepiece_codec.decode(F.col("ids"), model)).collect())
    for row in rows:
        ids = library.encode(row.text or "")
        assert row.ids == ids
        assert row.back == library.decode(ids)


def test_long_texts_are_encoded_and_decoded_in_runs(spark, model):
    texts = [prose(k, 6_000 * (k % 3)) for k in range(40)]  # more than one run of either
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = (table(spark, texts).coalesce(1).withColumn("ids", sentencepiece_codec.encode(F.col("text"), model))
            .withColumn("back", sentencepiece_codec.decode(F.col("ids"), model)).orderBy("doc_id").collect())
    assert [r.back for r in rows] == texts
    assert [r.ids for r in rows] == library.encode(texts)


def test_encoding_many_new_words_holds_little_memory(model):
    text = " ".join(f"w{k}x{k % 7}" for k in range(150_000))  # made-up words, each new
    encoder = sentencepiece_codec.WordEncoder(sentencepiece_codec.PieceTable(model))
    tracemalloc.start()
    try:
        ids, counts = encoder.encode([text])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_proto=model).encode(text)
    assert counts.tolist() == [len(ids)]
    assert peak < 80_000_000


def test_token_counts_equal_a_search_over_all_segmentations(spark, model):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.1, "ab": -2.5, "▁a": -2.2, "bab": -4.0, "▁abab": -6.5}

    def brute(text):
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            ways = [(best[s][0] + scores[text[s:end]], -best[s][1] - 1) for s in range(end) if text[s:end] in scores]
            score, tokens = max(ways)
            best.append((score, -tokens))
        return best[-1][1]

    words = ["", *("".join(w) for n in range(1, 6) for w in {tuple(random.Random(k).choices("ab", k=n)) for k in range(40)})]
    trie = token_counts.PrefixTrie(scores)
    trie.insert(set(words))
    assert trie.counts == {w: brute("▁" + w) for w in words}
    counted = table(spark, ODD_TEXTS).withColumn("n", token_counts.count_tokens(F.col("text"), model)).collect()
    assert [r.n for r in counted][:2] == [0, 0]
    assert all(r.n > 0 for r in counted[2:])


def test_shards_are_near_equal_and_places_have_no_gaps(spark, tmp_path):
    records = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 8).alias("size"))
    slotted = sharding.with_slots(records, "doc_id")
    sizes = sharding.slot_sizes(slotted)
    first = sharding.assign(sizes, 5)
    sharding.save_map(spark, str(tmp_path), 1, sizes, first)
    rows = sharding.place(slotted, sharding.read_map(spark, str(tmp_path), 1), "doc_id").collect()
    held = {}
    for row in rows:
        held.setdefault(row.shard, []).append(row)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in held.values())
    totals = [sum(r["size"] for r in own) for own in held.values()]
    assert max(totals) - min(totals) <= 104
    grown = sharding.rebalance(first, sizes, 6)
    moved = sum(b for slot, b, _ in sizes if grown[slot] != first[slot])
    assert moved < 0.25 * sum(b for _, b, _ in sizes)


def test_benchmark_items_are_found_whole_and_slightly_changed(spark, monkeypatch):
    items = [(k, prose(k, 45) + ". " + prose(k + 500, 8) + ".") for k in range(30)] + [(99, "too short"), (None, "x"), (98, None)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    changed = items[7][1].split()
    changed[20] = "other"
    texts = [prose(900, 300) + " " + items[3][1] + " " + prose(901, 200), " ".join(changed), prose(902, 400), None, "", "too short"]
    found = table(spark, texts).withColumn("hits", decontamination.find_items(F.col("text"), benchmark)).collect()
    assert [[h.item_id for h in r.hits] for r in found] == [[3], [7], [], [], [], []]
    assert table(spark, texts).select(decontamination.find_items(F.col("text"), benchmark.limit(0))).count() == 6
    monkeypatch.setattr(decontamination, "INDEX_CHARS", 2000)  # several parts must give the same scores
    again = table(spark, texts).withColumn("hits", decontamination.find_items(F.col("text"), benchmark)).collect()
    assert [[(h.item_id, round(h.score, 9)) for h in r.hits] for r in again] == [
        [(h.item_id, round(h.score, 9)) for h in r.hits] for r in found]


@pytest.mark.parametrize("block", [512, 4])  # small blocks leave much to be compared between them
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
    r, texts = random.Random(5), [None, "", "one", "one", "One  two", "one\ttwo"]
    for group in range(6):
        base = prose(group, 80).split()
        for _ in range(9):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(80)] = "new" + str(r.randint(0, 9))
            texts.append(" ".join(copy))
    rows = near_duplicates.near_duplicates(table(spark, texts), near_duplicates.Likeness(3, 85)).collect()
    sets = [(lambda w: {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())((t or "").lower().split()) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in rows} == {k: (len(s), least[k]) for k, s in enumerate(sets)}

    documents = table(spark, texts)
    again = documents.unionByName(documents.where("doc_id < 8")).unionByName(documents.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    kept = near_duplicates.keep_one(again, near_duplicates.Likeness(3, 85))
    assert kept.columns == documents.columns
    ids = [x.doc_id for x in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({k for k, v in enumerate(least) if k == v})
    assert ids.count(None) == 2


def test_near_duplicates_whose_ids_repeat_with_other_texts(spark):
    rows = spark.createDataFrame([(1, prose(1)), (2, prose(1)), (2, prose(2)), (2, prose(2)), (None, prose(1)), (3, prose(3))], "doc_id bigint, text string")
    assert sorted(r.component_id for r in near_duplicates.near_duplicates(rows).collect()) == [1, 1, 1, 2, 2, 3]
    kept = sorted(((r.doc_id, r.text) for r in near_duplicates.keep_one(rows).collect()), key=str)
    assert kept == sorted([(1, prose(1)), (2, prose(2)), (None, prose(1)), (3, prose(3))], key=str)


@pytest.mark.parametrize("part", [10_000, 2])
def test_repeated_strings_go_and_the_rest_stays(spark, monkeypatch, part):
    monkeypatch.setattr(repeated_passages, "PART", part)
    r = random.Random(3)
    shared = [prose(k, 60) for k in range(3)]
    texts = [None, "", "short", "é" * 300, "x" * 199, prose(50, 90), prose(50, 90)]
    texts += [prose(100 + k, 30) + r.choice(shared)[r.randint(0, 60):] + prose(200 + k, 30) for k in range(20)]
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for data in raw:
        for k in range(len(data) - 199):
            seen[data[k:k + 200]] = seen.get(data[k:k + 200], 0) + 1
    for row in repeated_passages.remove_repeats(table(spark, texts)).collect():
        data = raw[row.doc_id]
        gone = {p for k in range(len(data) - 199) if seen[data[k:k + 200]] > 1 for p in range(k, k + 200)}
        assert row.n_removed == len(gone)
        assert row.text == bytes(c for k, c in enumerate(data) if k not in gone).decode("utf-8", "replace")


def test_many_surroundings_of_one_anchor_take_time_in_proportion():
    n, middle = 20_000, b"m" * 50
    r = random.Random(5)  # made-up bytes around one anchor; the last two share 200 of them
    data = [r.randbytes(150) + middle + r.randbytes(150) for _ in range(n)]
    data[-1] = data[-1][:50] + data[-2][50:250] + data[-1][250:]
    whole = np.zeros(n, np.int64), np.full(n, repeated_passages.STARTS)
    began = time.process_time()
    left, right = repeated_passages.reach(data, np.full(n, 150), np.zeros(n, np.uint64), *whole)
    assert time.process_time() - began < 20  # comparing all pairs takes minutes
    assert np.flatnonzero(right).tolist() == [n - 2, n - 1] and left[-1] >= 100 and right[-1] >= 100


def test_fingerprints_and_search_by_radius(spark):
    texts = [prose(1), prose(1), prose(2), None, "", prose(1, 119) + " end"]
    rows = {r.doc_id: (r.high, r.low) for r in fingerprints.fingerprints(table(spark, texts), "doc_id").collect()}
    assert rows[0] == rows[1] != rows[2] and rows[3] == rows[4]
    near = [bin((a ^ b) & (2 ** 64 - 1)).count("1") for a, b in zip(rows[0], rows[5])]
    assert sum(near) < 30

    stored = [(0, 0), (7, 0), (1, 3), (-1, 0), (15, 0), (1 << 62, 1 << 40)]
    prints = spark.createDataFrame(stored, "high bigint, low bigint")
    found = fingerprints.within(prints.limit(1), prints, radius=3).collect()
    assert {(r.other_high, r.other_low): r.distance for r in found} == {(0, 0): 0, (7, 0): 3, (1, 3): 3, (1 << 62, 1 << 40): 2}


def test_search_finds_copies_with_one_changed_word(spark):
    texts = [prose(k, 200) for k in range(20)]
    copies = [" ".join([*t.split()[:90], "changed", *t.split()[91:]]) for t in texts]
    own, changed = (fingerprints.fingerprints(table(spark, x), "doc_id").toDF("doc_id", "high", "low") for x in (texts, copies))
    found = fingerprints.within(own, changed).join(own, ["high", "low"]).join(
        changed.toDF("copy_id", "other_high", "other_low"), ["other_high", "other_low"]).collect()
    assert all(r.doc_id == r.copy_id for r in found)
    assert len(found) >= 19


def test_next_documents_wrap_around(spark):
    documents = spark.createDataFrame([(i, str(i)) for i in (5, -9_000_000, 7, 10 ** 12, 6)] + [(None, "none")], "doc_id bigint, text string")
    rows = {r.text: r.next_text for r in fingerprints.with_next(documents).collect()}
    assert rows == {"-9000000": "5", "5": "6", "6": "7", "7": "1000000000000", "1000000000000": "none", "none": "-9000000"}


def test_license_phrases(spark):
    texts = ["Under the MIT License, or CC-BY-NC. CC BY NC!", "Licensed under the Apache License, Version 2.0", None, "", "by nc",
             "This is the GNU General new Public License, version 3.", "under the mit Kcense"]
    rows = sorted(license_scan.scan(table(spark, texts)).collect())
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows[:5]] == [
        (11, 3, 0, 8, "cc-by-nc,mit"), (8, 1, 3, 3, "apache-2"), (0, 0, None, None, ""), (0, 0, None, None, ""), (2, 0, None, None, "")]
    assert rows[6].labels == ""
    assert (rows[5].n_base, rows[5].labels) == (0, "gpl-3")


def test_license_phrases_with_changed_words(spark):
    texts = ["the GNU General Public License as published by the Free Software Foundation, either version 3",
             "GNU General Public Licence, version 2", "GNU General Public License", "the terms of the public license",
             "Permission is hereby given, free of charge, to any person obtaining a copy of this software",
             "redistribution and any use in source and binary forms, with or without changes, are permitted"]
    rows = sorted(license_scan.scan(table(spark, texts)).collect())
    assert [r.labels for r in rows] == ["gpl-3", "gpl-2", "", "", "mit", "bsd"]


def test_personal_data_is_found_and_redacted(spark):
    # Invented addresses and numbers; the card number is a well-known test number.
    text = "é a.b@mail.example.com, 10.0.0.255 10.0.0.256 card 4111 1111 1111 1111 or 4111111111111112, +1 (555) 555-0100."
    documents = table(spark, [text, None, "", "@", "1" * 5000, "a" * 50_000])
    found = personal_data.find(documents, personal_data.Trees())
    spans = {r.doc_id: r.spans for r in found.select("doc_id", personal_data.as_text(personal_data.all_checked()).alias("spans")).collect()}
    assert spans == {0: "email:2:22,ip:24:34,card:51:70,phone:92:109", 1: "", 2: "", 3: "", 4: "", 5: ""}
    clean = personal_data.redact(documents, personal_data.Trees())
    assert clean.columns == documents.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[0] == "é [EMAIL], [IP] 10.0.0.256 card [CARD] or 4111111111111112, [PHONE]."
    assert texts[1] is None and texts[4] == "1" * 5000


def test_personal_data_without_a_checked_format_is_redacted(spark):
    # Invented numbers and addresses.
    texts = {"Ask for Ann at (555) 123-4567 today.": "Ask for Ann at [PHONE] today.",
             "In 2015 555-123-4567 was hers": "In 2015 [PHONE] was hers",
             "his number, 078-05-1120, is old": "his number, [ID], is old",
             "please call 5551234567 now": "please call [PHONE] now",
             "write to ann (at) mail.example soon": "write to [EMAIL] soon",
             "from 2015-01-12 to 2016-11-30": None, "order 5551234567 came": None, "it costs 120 000 000 a year": None,
             "card 4111111111111112": None, "10.0.0.256": None}
    documents = table(spark, [*texts, *(prose(k) for k in range(40))])
    clean = {r.doc_id: r.text for r in personal_data.redact(documents, personal_data.fit(documents)).collect()}
    assert [clean[k] for k in range(len(texts))] == [after or before for before, after in texts.items()]
    assert all(clean[len(texts) + k] == prose(k) for k in range(40))


def test_toxicity_on_texts_it_was_not_fitted_on(spark):
    # "grobble" and "snarkwit" stand for insults.
    def text(k, bad):
        words = prose(k, 150).split()
        if bad:
            words[10::25] = random.Random(k).choices(["grobble", "snarkwit"], k=len(words[10::25]))
        return " ".join(words)

    model = toxicity.fit_texts([text(k, True) for k in range(150)], [text(k, False) for k in range(1000, 1300)])
    texts = [text(k, k % 2 == 0) for k in range(5000, 5060)]
    rows = table(spark, [*texts, None, ""]).select("doc_id", toxicity.score(F.col("text"), model).alias("p")).collect()
    assert sum((r.p >= 0.5) == (r.doc_id % 2 == 0) for r in rows[:60]) >= 54
    assert rows[60].p == rows[61].p < 0.5
    assert toxicity.fit_texts([], ["a b"]).constant == 0.0
