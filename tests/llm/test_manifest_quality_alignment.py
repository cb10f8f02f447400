"""Manifest, quality and alignment against plain versions, on small rows that the tests make up."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from colcensus.llm import alignment, jobs, merkle, quality
from tests.llm.test_text_operators import ODD_TEXTS, prose

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree string, place int"


def written(spark, folder, rows, labels=()):
    """A folder of tables with further columns whose names the operators use inside."""
    spark.createDataFrame([(*r, "x", 1) for r in rows], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes):
    """The root over ``nodes``, and the siblings of each on the way: (on the left?, digest)."""
    proofs, own, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for k, at in enumerate(own):
            if at ^ 1 < len(level):
                proofs[k].append((at % 2 == 1, level[at ^ 1]))
            else:
                proofs[k].append(None)
        level = [sha("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
        own = [at // 2 for at in own]
    return level[0], proofs


def expected_manifest(rows):
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        trees[row[2]].append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    roots = {n: climb([leaf(*r) for r in trees[n]]) for n in names}
    root, last = climb([roots[n][0] for n in names])
    out = {}
    for name, upper in zip(names, last):
        for row, lower in zip(trees[name], roots[name][1]):
            node = leaf(*row)
            if zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None:
                node = leaf(*row[:4], row[4] + 1)
            for step in lower + upper:
                node = sha(node) if step is None else sha(step[1] + node if step[0] else node + step[1])
            proof = sha("".join(step[1] for step in lower + upper if step))
            out[row[0]] = (leaf(*row), roots[name][0], root, proof, node, node == root)
    return out


def test_manifest_equals_a_tree_built_level_by_level(spark, tmp_path, monkeypatch):
    r = random.Random(2)
    rows = [(k * 3 - 50, r.choice(ODD_TEXTS), r.choice([None, "", "en", "en", "en", "é", "z"]), r.choice([None, "s"]), r.choice([None, 5]))
            for k in range(150)]
    data = written(spark, tmp_path, rows)
    for levels in (12, 2):  # blocks of four records make several passes
        monkeypatch.setattr(merkle, "LEVELS", levels)
        monkeypatch.setattr(merkle, "BLOCK", 2 ** levels)
        found = {x.doc_id: tuple(x)[1:] for x in jobs.merkle_manifest(spark, data).collect()}
        assert found == expected_manifest(rows)
    assert any(not x[-1] for x in found.values()) and any(x[-1] for x in found.values())


def test_repeated_records_have_places_of_their_own(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, None)], "doc_id bigint, lang string").withColumn(
        "digest", merkle.record_digest(F.col("doc_id"), F.col("lang")))
    found = merkle.manifest(rows, "lang", "doc_id").withColumn("up", merkle.fold(F.col("digest"), F.col("witness"))).collect()
    assert len(found) == 4 and all(x.up == x.root for x in found)


def test_quality_on_texts_it_was_not_fitted_on(spark, tmp_path):
    def text(k):
        words = prose(k, 80).split()
        kind = k % 4  # two kinds of poor texts: marks after every word, and words said many times
        return " ".join(words if kind < 2 else [w + "%%" for w in words] if kind == 2 else [w for w in words[:9] for _ in range(12)])

    rows = [(k, text(k), "en", None, None) for k in range(400)] + [(400, None, None, None, None), (401, "", None, None, None)]
    data = written(spark, tmp_path, rows, [(k, int(k % 4 < 2), None) for k in range(400)] + [(400, None, None), (999, 1, None)])
    found = {x.doc_id: x for x in jobs.quality_scores(spark, data).collect()}
    held = [k for k in range(400) if zlib.crc32(str(k).encode()) % 3 == 1]
    assert len(found) == 402 and [k for k in sorted(found) if found[k].held_out and k < 400] == held
    assert sum(found[k].predicted == (k % 4 < 2) for k in held) >= 0.97 * len(held)
    assert found[400].score == found[401].score and 0 <= found[400].score <= 1


def test_quality_scores_do_not_depend_on_the_batch():
    texts = [prose(k, 5 + 10 * k) for k in range(60)] + ["", "a", "the the the the", prose(1, 9) + " é" * 5]
    model = quality.fit_texts(texts, [k % 2 for k in range(len(texts))])
    together = [s for x in quality.term_weights(quality.large_text(pa.array(texts))) for s in quality.vote(model, x)]
    alone = [quality.vote(model, x)[0] for t in texts for x in quality.term_weights(quality.large_text(pa.array([t])))]
    assert together == pytest.approx(alone, abs=2e-6)
    assert quality.fit_texts(["a"], [0]) == 0.0 and quality.fit_texts([], []) == 1.0


def expected_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(c): c for c in plain} | {chr(256 + k): c for k, c in enumerate(c for c in range(256) if c not in plain)}
    everything = []
    for text in texts:
        spaced = (" " + text).encode() if text else b""
        x = [(i, bytes(map(byte_of.get, a.id_to_token(i)))) for i in (a.encode(" " + text, add_special_tokens=False).ids if text else [])]
        y = [(i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
             for i in (b.encode(text) if text else [])]
        if not text or b"".join(t for _, t in x) != spaced or b"".join(t for _, t in y) != spaced:
            everything.append(None)
            continue
        groups, left, right, ends = [], [], [], [0, 0]
        while x or y:
            side = 0 if ends[0] <= ends[1] else 1
            i, token = (x, y)[side].pop(0)
            (left, right)[side].append(i)
            ends[side] += len(token)
            if ends[0] == ends[1]:
                groups.append((left, right))
                left, right = [], []
        everything.append(groups)
    count = Counter(pair for groups in everything if groups for pair in {(i, j) for l, r in groups for i in l for j in r})
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    for groups in everything:
        if groups is None:
            yield (0, 0, 0, 0, 0, 0, "")
            continue
        links = [(i, j) for l, r in groups for i in l for j in r]
        named = ";".join(",".join(map(str, l)) + "|" + ",".join(map(str, r)) for l, r in groups)
        yield (sum(len(l) for l, _ in groups), sum(len(r) for _, r in groups), len(groups), len(links),
               sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links), sha(named))


def test_alignment_equals_a_walk_over_both_token_lists(spark, tmp_path, monkeypatch):
    r = random.Random(4)
    texts = ODD_TEXTS + ["a ▁ b", "<|endoftext|> <s></s>", " " * 400 + "x" + "\n" * 90, "ｶﾞ ёжик don't  stop now \x1c x", "漢字 " * 40]
    texts += ["".join(r.choice(["ab", " the", " ", "ing", ". ", ",", "\n", "1", "é", "🙂", " of"]) for _ in range(r.randint(1, 80))) for _ in range(120)]
    data = written(spark, tmp_path, [(k, t, None, None, None) for k, t in enumerate(texts)])
    expected = list(expected_alignment(texts))
    for limits in ({}, {"MERGED_BYTES": 500, "PIECE_CHARS": 20, "REMEMBERED_WORDS": 10, "RUN_TEXT_BYTES": 900}):
        for name, value in limits.items():  # many merges, pieces and runs, which must not change a number
            monkeypatch.setattr(alignment, name, value)
        found = {x.doc_id: tuple(x)[1:] for x in jobs.tokenizer_alignment(spark, data).collect()}
        assert found == dict(enumerate(expected))


def test_no_documents_give_no_rows(spark, tmp_path):
    data = written(spark, tmp_path, [])
    for job in (jobs.merkle_manifest, jobs.quality_scores, jobs.tokenizer_alignment):
        assert job(spark, data).count() == 0


def test_many_new_words_are_encoded_a_part_at_a_time(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        pair = alignment.TokenizerPair(a.read(), b.read())
    text = " ".join(f"w{k}x{k % 7}" for k in range(45_000))  # made-up words, each new
    sizes, encode = [], pair.encode
    monkeypatch.setattr(pair, "encode", lambda words: sizes.append(len(words)) or encode(words))
    stats = alignment.WordLinks(pair).align([text])[0]
    assert max(sizes) <= 20_000 and sum(sizes) == 45_000
    assert stats[0, :2].tolist() == [len(ids[0]) for ids in pair.ids([text])]
