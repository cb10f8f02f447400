"""Align two tokenizers over a collection: which tokens stand for the same bytes, and how often.

Every text, with a space in front, is encoded by a byte-level BPE tokenizer (A)
and by a SentencePiece model (B). Offsets where tokens of both end cut the bytes
into groups, and every A token is linked with every B token of its group. A pair
of ids counts once for each document that has it linked.

Counting spills to the shared folder. A task turns a run of texts into records
(pair, document, times), sorted by A id, B id and document, and deals them by A
id to ``PARTS`` compressed runs. Runs that fit in memory together are merged with
a heap, which counts each pair; the counts of such merges are summed up and give
each A id its most frequent partners. The same runs are then read once more, and
what their pairs count for is handed back to the documents.

Texts are cut into words, as neither tokenizer has a token that crosses a single
space after another character. Every distinct word is encoded once per task and
remembered within bounds. NULL and empty texts have no tokens, nor have texts
that either tokenizer doesn't give back byte by byte. Strings of special tokens
are plain text.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colcensus.functions.udf_support import ship_by_value
from colcensus.llm.text import chunks, large_text, take_ranges
from colcensus.session import materialise

ship_by_value(__name__)

PARTS = 32
#: Bits for the B id in a pair's number, for a text's row among those encoded together, and for a word's number.
B_BITS, ROW_BITS, WORD_BITS = 20, 23, 32
#: Compressed bytes of runs that are merged together, and of text that makes one set of runs.
MERGED_BYTES, RUN_TEXT_BYTES = 32_000_000, 4_000_000
#: A longer text is cut between words, and encoded piece by piece.
PIECE_CHARS = 1_000_000
#: Words that a task remembers, that it encodes before it keeps their links, and that go to a tokenizer as one text.
REMEMBERED_WORDS, LEARNT_AT_ONCE, WORDS_AT_ONCE = 300_000, 20_000, 500
#: Pairs of a run that are turned into Python numbers at a time.
MERGED_AT_ONCE = 4096
SPACE = "▁"
BORDER = re.compile(r" (?<=\S )(?=\S)")
STATS = ["n_a", "n_b", "n_groups", "n_links"]


@dataclass(frozen=True)
class Alignment:
    """``documents``: a row per text with its counts; ``pairs``: ``a, b, n_docs, best`` of every linked pair of ids."""

    documents: DataFrame
    pairs: DataFrame


class TokenizerPair:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, byte_level: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = tokenizers.Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        # The byte-level alphabet: printable bytes stand for themselves, the others follow from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.spellings = [
            [bytes(byte_of[c] for c in self.a.id_to_token(i) if c in byte_of) for i in range(self.a.get_vocab_size())],
            [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
             else self.b.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.b.vocab_size())]]
        self.sizes = [np.array([len(t) for t in own]) for own in self.spellings]

    def ids(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each text with a space in front."""
        spaced = [" " + t for t in texts]
        return [e.ids for e in self.a.encode_batch_fast(spaced, add_special_tokens=False)], self.b.encode(texts, num_threads=1)

    def encode(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """All ids of A and of B, one word after the other, and whether both give a word's bytes back; others have no ids."""
        # Words are encoded many at a time, with the spaces between them that both tokenizers cut at.
        runs, plain = [], []
        for word in words:
            if word and SPACE not in word and word == word.strip():
                plain.append(word)
            else:
                runs += [" ".join(plain), word] if plain else [word]
                plain = []
            if len(plain) == WORDS_AT_ONCE:
                runs.append(" ".join(plain))
                plain = []
        runs += [" ".join(plain)] if plain else []
        ids = [np.fromiter(chain.from_iterable(own), np.int64) for own in self.ids(runs)]
        meant = "".join(" " + w for w in words).encode()
        if all(b"".join(map(own.__getitem__, i.tolist())) == meant for own, i in zip(self.spellings, ids)):
            return ids, np.ones(len(words), bool)
        each = self.ids(words)
        good = np.array([all(b"".join(map(own.__getitem__, i)) == (" " + word).encode() for own, i in zip(self.spellings, pair))
                         for word, *pair in zip(words, *each)])
        return [np.fromiter((i for own, fine in zip(side, good) if fine for i in own), np.int64) for side in each], good


def _sum_equal(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(values[order], first)


class WordLinks:
    """For each word met: its tokens' groups as text, its numbers, and its linked pairs."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__  # a new word gets the next number
        self.texts: list[str] = []
        self.stats = np.zeros((0, len(STATS)), np.int64)
        self.good = np.zeros(0, bool)
        self.starts = self.counts = self.pairs = self.times = np.zeros(0, np.int64)

    def learn(self) -> None:
        """Encode the words that have a number but no entry yet, a part at a time: their tokens take far more room than their links."""
        new = islice(self.known, len(self.texts), None)
        while words := list(islice(new, LEARNT_AT_ONCE)):
            self._learn(words)

    def _learn(self, words: list[str]) -> None:
        (a_ids, b_ids), good = self.pair.encode(words)
        a_ends, b_ends = (np.cumsum(size[i]) for size, i in zip(self.pair.sizes, (a_ids, b_ids)))
        word_ends = np.cumsum(np.where(good, [len(w.encode()) + 1 for w in words], 0))
        borders = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(borders, a_ends), np.searchsorted(borders, b_ends)
        in_a, in_b = (np.bincount(g, minlength=len(borders)) for g in (a_group, b_group))
        word = np.searchsorted(word_ends, borders)
        stats = np.column_stack([np.bincount(word, n, len(words)).astype(np.int64)
                                 for n in (in_a, in_b, np.ones(len(borders)), in_a * in_b)])

        # Equal tokens of a group go on as one with a count: long runs of one character have groups of many tokens.
        (a_keys, a_times), (b_keys, b_times) = (
            _sum_equal(g << B_BITS | i, np.ones(len(i), np.int64)) for g, i in ((a_group, a_ids), (b_group, b_ids)))
        b_start = np.searchsorted(b_keys >> B_BITS, np.arange(len(borders) + 1))
        group = a_keys >> B_BITS
        partners = (b_start[1:] - b_start[:-1])[group]
        b_at = take_ranges(b_start[group], partners)
        low = (1 << B_BITS) - 1
        linked = np.repeat(a_keys & low, partners) << B_BITS | b_keys[b_at] & low
        times = np.repeat(a_times, partners) * b_times[b_at]
        counts = np.bincount(word[group], partners, len(words)).astype(np.int64)  # groups stand in the order of their words

        a_text, b_text = a_ids.tolist(), b_ids.tolist()
        groups, i, j = [], 0, 0
        for m, n in zip(in_a.tolist(), in_b.tolist()):
            groups.append(f"{a_text[i]}|{b_text[j]}" if m == n == 1
                          else ",".join(map(str, a_text[i:i + m])) + "|" + ",".join(map(str, b_text[j:j + n])))
            i, j = i + m, j + n
        ends = np.cumsum(stats[:, 2]).tolist()
        self.texts += [";".join(groups[a:b]) for a, b in zip([0, *ends], ends)]
        self.starts = np.append(self.starts, len(self.pairs) + np.cumsum(counts) - counts)
        for name, new in (("stats", stats), ("good", good), ("counts", counts), ("pairs", linked), ("times", times)):
            setattr(self, name, np.concatenate([getattr(self, name), new]))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Numbers and groups' digest of each text; then the records in order: pair, text, and how often it has the pair."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        number = self.known.__getitem__
        index = [np.fromiter((number(w) for piece in _pieces(t) for w in BORDER.split(piece)), np.int64)
                 if t else np.zeros(0, np.int64) for t in texts]
        self.learn()
        digests = []
        for row, own in enumerate(index):
            if len(own) and not self.good[own].all():
                own = index[row] = own[:0]
            digest = hashlib.sha256()
            for k in range(0, len(own), PIECE_CHARS):
                digest.update((";" * (k > 0) + ";".join(map(self.texts.__getitem__, own[k:k + PIECE_CHARS].tolist()))).encode())
            digests.append(digest.hexdigest() if len(own) else "")
        row = np.repeat(np.arange(len(texts)), [len(own) for own in index])
        word, n = _sum_equal(row << WORD_BITS | np.concatenate(index), np.ones(len(row), np.int64))
        row, word = word >> WORD_BITS, word & (1 << WORD_BITS) - 1
        stats = np.zeros((len(texts), len(STATS)), np.int64)
        np.add.at(stats, row, self.stats[word] * n[:, None])
        counts = self.counts[word]
        at = take_ranges(self.starts[word], counts)
        records, times = _sum_equal(self.pairs[at] << ROW_BITS | np.repeat(row, counts), self.times[at] * np.repeat(n, counts))
        return stats, digests, records >> ROW_BITS, records & (1 << ROW_BITS) - 1, times


def _pieces(text: str) -> Iterator[str]:
    """The text, cut at single spaces between words about every ``PIECE_CHARS``; those spaces are left out."""
    start = 0
    while len(text) - start > PIECE_CHARS and (border := BORDER.search(text, start + PIECE_CHARS)):
        yield text[start:border.start()]
        start = border.end()
    yield text[start:]


def pack(pairs: np.ndarray, rows: np.ndarray, times: np.ndarray) -> bytes:
    """Sorted records as one compressed run: each pair once, with its number of documents."""
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    head = np.array([len(first), len(pairs)])
    parts = [head, np.diff(pairs[first], prepend=0), np.diff(np.append(first, len(pairs))).astype(np.uint32),
             rows.astype(np.uint32), times.astype(np.uint32)]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(p.tobytes() for p in parts))


def unpack(run: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a run, the number of documents of each, and the records' documents and times."""
    raw = zstandard.ZstdDecompressor().decompress(run)
    pairs, records = np.frombuffer(raw, np.int64, 2)
    at = 16 + 8 * int(pairs)
    numbers = np.frombuffer(raw, np.uint32, int(pairs) + 2 * int(records), at)
    return (np.cumsum(np.frombuffer(raw, np.int64, int(pairs), 16)), numbers[:pairs],
            numbers[pairs:pairs + records], numbers[pairs + records:])


def _spill(byte_level: str, piece_model: bytes, key_type: pa.DataType):
    names = ["row", "doc_id", *STATS, "groups_sha256", "part", "run", "run_bytes"]
    types = [pa.int64(), key_type, *[pa.int64()] * 4, pa.string(), pa.int32(), pa.binary(), pa.int64()]

    def batch(**columns) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[n], t) if n in columns else pa.nulls(size, t) for n, t in zip(names, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = WordLinks(TokenizerPair(byte_level, piece_model))
        row = TaskContext.get().partitionId() << 33
        for table in batches:
            texts = large_text(table["text"])
            for a, b in chunks(texts, RUN_TEXT_BYTES):
                stats, digests, pairs, rows, times = links.align(texts[a:b].to_pylist())
                yield batch(row=np.arange(row, row + b - a), doc_id=table["doc_id"][a:b],
                            **dict(zip(STATS, stats.T)), groups_sha256=digests)
                part = (pairs >> B_BITS) % PARTS
                for k in np.unique(part).tolist():
                    own = part == k
                    packed = pack(pairs[own], rows[own], times[own])
                    yield batch(row=[row], part=[k], run=[packed], run_bytes=[len(packed)])
                row += b - a

    return run


def _merge(table: pa.Table) -> pa.Table:
    """Count the pairs of all runs of a group."""
    def stream(run: pa.Scalar) -> Iterator[tuple[int, int]]:
        pairs, docs, _, _ = unpack(run.as_py())
        docs = docs.copy()  # lets go of the rest of the run
        for k in range(0, len(pairs), MERGED_AT_ONCE):
            yield from zip(pairs[k:k + MERGED_AT_ONCE].tolist(), docs[k:k + MERGED_AT_ONCE].tolist())

    pairs, counts = [], []
    for pair, same in groupby(heapq.merge(*map(stream, table["run"])), key=lambda x: x[0]):
        pairs.append(pair)
        counts.append(sum(n for _, n in same))
    size = len(pairs)
    return pa.table({"part": pa.array([table["part"][0].as_py()] * size, pa.int32()),
                     "batch": pa.array([table["batch"][0].as_py()] * size, pa.int64()),
                     "pair": pa.array(pairs, pa.int64()), "n": pa.array(counts, pa.int64())})


def _hand_back(runs: pa.Table, known: pa.Table) -> pa.Table:
    """What the links of each document count for, run by run."""
    known = known.sort_by("pair")
    pairs, total, best = (known[c].to_numpy() for c in ("pair", "total", "best"))
    out = []
    for first, run in zip(runs["row"].to_pylist(), runs["run"]):
        own, docs, rows, times = unpack(run.as_py())
        at = np.repeat(np.searchsorted(pairs, own), docs)
        order = np.argsort(rows, kind="stable")
        cut = np.flatnonzero(np.append(True, np.diff(rows[order].astype(np.int64)) > 0))
        times = times.astype(np.int64)
        out.append((rows[order][cut] + np.int64(first), np.add.reduceat((total[at] * times)[order], cut),
                    np.add.reduceat((best[at] * times)[order], cut)))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("row", "count_sum", "n_best"), columns)))


def align(documents: DataFrame, byte_level: str, piece_model: bytes) -> Alignment:
    """Align the tokenizers (a JSON text and the bytes of a model) over all rows of ``documents`` (``doc_id, text``).

    The documents' columns are ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; ``n_best``, the links to a partner that no other one of their A id
    outnumbers; ``count_sum``, the counts of all links' pairs; and
    ``groups_sha256``, the digest of the groups, '' without tokens. Rows may repeat.
    """
    texts = documents.select("doc_id", "text")
    key = texts.schema["doc_id"].dataType
    key_type = texts.select("doc_id").limit(0).toArrow().schema.field(0).type
    numbers = ", ".join(f"{s} bigint" for s in STATS)
    spilled = materialise(texts.mapInArrow(
        _spill(byte_level, piece_model, key_type),
        f"row bigint, doc_id {key.simpleString()}, {numbers}, groups_sha256 string, part int, run binary, run_bytes bigint"),
        "alignment_runs")
    rows = spilled.where("part IS NULL").select("row", "doc_id", *STATS, "groups_sha256")
    largest = spilled.where("part IS NOT NULL").groupBy("part").agg(F.sum("run_bytes").alias("n")).agg(F.max("n")).first()[0] or 0
    runs = spilled.where("part IS NOT NULL").select(
        "part", F.pmod(F.xxhash64("row"), F.lit(1 + largest // MERGED_BYTES)).alias("batch"), "row", "run")

    group = ["part", "batch"]
    merged = materialise(runs.groupBy(*group).applyInArrow(_merge, "part int, batch bigint, pair bigint, n bigint"), "alignment_counts")
    one_a = Window.partitionBy("a")  # at most one row for each B id
    totals = materialise(merged.groupBy("pair").agg(F.sum("n").alias("total")).withColumn(
        "a", F.shiftright("pair", B_BITS)).withColumn(
        "best", (F.col("total") == F.max("total").over(one_a)).cast("int")), "alignment_pairs")
    known = merged.select(*group, "pair").join(totals.select("pair", "total", "best"), "pair")
    counted = runs.groupBy(*group).cogroup(known.groupBy(*group)).applyInArrow(
        _hand_back, "row bigint, count_sum bigint, n_best bigint").groupBy("row").agg(
        F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    zero = F.lit(0).cast("long")
    return Alignment(
        rows.join(counted, "row", "left").select(
            "doc_id", *STATS, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"),
        totals.select(F.col("a").cast("int").alias("a"), F.col("pair").bitwiseAND(F.lit((1 << B_BITS) - 1)).cast("int").alias("b"),
                      F.col("total").alias("n_docs"), F.col("best").cast("boolean").alias("best")))
