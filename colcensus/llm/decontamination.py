"""Passages of test items inside documents, found with a BM25 index of the items.

The items of a benchmark are indexed: for each term its postings, and for each
block of items the term's greatest weight in it. Weights are BM25 weights
divided by the least that any ``STEP`` words in a row of the item score, and each
such stretch of a document lies whole in some passage, so an exact copy scores at
least 1 whatever its length. Every document is cut into overlapping passages and each
passage is a query. Three bounds come one after the other: the terms' greatest
weights anywhere, then those of each block, then exact scores of the items in
the blocks that are left. What reaches the threshold is retrieved, all of it.

A retrieved item counts as found if words of it that stand in runs of five words
shared with the passage's surroundings make up most of its question (all
sentences but the last) and of its answer (the last), and four fifths of the whole.

Letters A-Z count as lower case, other ASCII characters but digits separate
words. Items of fewer than five words can't be told from ordinary text and match
nothing; so do NULL and empty texts. Items are read in parts of bounded size,
each of which is compared with all documents. How rare a term is and how long
items are is counted over all of them, so scores don't depend on the parts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colcensus.functions.udf_support import ship_by_value
from colcensus.llm.text import chunks, large_text, take_ranges
from colcensus.session import materialise

ship_by_value(__name__)

RUN = 5
PASSAGE, STEP = 100, 50
THRESHOLD = 0.7
PART_OVERLAP, WHOLE_OVERLAP = 0.5, 0.8
BLOCK_ITEMS = 8
#: Bounds of passages by blocks that are held at a time.
BOUND_CELLS = 4_000_000
#: Characters of items in one index, which every task holds.
INDEX_CHARS = 16_000_000
K1, B = 1.2, 0.75
FOUND = "array<struct<item_id:bigint,score:double,overlap:double>>"
FOUND_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("overlap", pa.float64())]))

_KEPT = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_KEPT).split()


@dataclass(frozen=True)
class Spread:
    """Over all items that can match: their number, mean length in words, and how many have a term."""

    items: int
    mean: float
    of: dict[bytes, int]


class ItemIndex:
    def __init__(self, items: list[tuple[int, str]], spread: Spread):
        split = [(i, words_of(t), len(words_of(" ".join(re.split(r"(?<=[.?!])\s+", t.strip())[:-1])))) for i, t in items]
        self.items = [(i, w, q) for i, w, q in split if len(w) >= RUN]
        self.terms = {t: k for k, t in enumerate(dict.fromkeys(w for _, ws, _ in self.items for w in ws), 1)}
        n, mean, having = spread.items, spread.mean, spread.of
        entries = []
        for k, (_, words, _) in enumerate(self.items):
            counts = Counter(words)
            weight = {t: math.log(1 + (n - having[t] + .5) / (having[t] + .5)) * c * (K1 + 1)
                      / (c + K1 * (1 - B + B * len(words) / mean)) for t, c in counts.items()}
            own = min(sum(weight[t] for t in set(words[a:a + STEP])) for a in range(max(1, len(words) - STEP + 1)))
            entries += [(self.terms[t], k, w / own) for t, w in weight.items()]
        entries.sort()
        term, self.post_item, self.post_weight = (np.array(x) for x in zip(*entries)) if entries else (np.zeros(0, int),) * 3
        size = len(self.terms) + 2
        self.post_start = np.searchsorted(term, np.arange(size))
        block = self.post_item // BLOCK_ITEMS
        head = np.flatnonzero(np.append(True, (np.diff(term) != 0) | (np.diff(block) != 0))) if len(term) else np.zeros(0, int)
        self.block_of, self.block_max = block[head], np.maximum.reduceat(self.post_weight, head) if len(head) else np.zeros(0)
        self.block_start = np.searchsorted(term[head], np.arange(size))
        self.most = np.zeros(size)
        np.maximum.at(self.most, term, self.post_weight)
        self.runs = []
        for _, words, _ in self.items:
            ids, places = [self.terms[w] for w in words], {}
            for k in range(len(ids) - RUN + 1):
                places.setdefault(tuple(ids[k:k + RUN]), []).append(k)
            self.runs.append(places)

    def _worth_scoring(self, step: np.ndarray, term: np.ndarray, both: np.ndarray) -> np.ndarray:
        """Passages that some block of items could score high enough.

        ``step, term`` are the distinct terms of each step, in order of the steps;
        ``both`` says of each step whether its passage has the next one too.
        """
        bound = np.bincount(step, self.most[term], len(both))
        near = np.flatnonzero(bound + np.where(both, np.append(bound[1:], 0), 0) >= THRESHOLD)
        blocks, out = -(-len(self.items) // BLOCK_ITEMS), []
        for some in np.array_split(near, 1 + len(near) * blocks // BOUND_CELLS):
            if not len(some):
                continue
            low, high = some[0], some[-1] + 2
            a, b = np.searchsorted(step, (low, high))
            start = self.block_start[term[a:b]]
            lengths = self.block_start[term[a:b] + 1] - start
            at = take_ranges(start, lengths)
            cell = np.repeat(step[a:b] - low, lengths) * blocks + self.block_of[at]
            table = np.bincount(cell, self.block_max[at], (high - low) * blocks).reshape(-1, blocks)
            sums = table[some - low] + table[some - low + 1] * both[some, None]
            out.append(some[(sums >= THRESHOLD).any(axis=1)])
        return np.concatenate(out) if out else near

    def retrieve(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items that score at least ``THRESHOLD`` against a passage, given its distinct terms."""
        start, stop = self.block_start[terms], self.block_start[terms + 1]
        at = take_ranges(start, stop - start)
        bound = np.bincount(self.block_of[at], self.block_max[at])
        if not (bound >= THRESHOLD).any():
            return []
        start, stop = self.post_start[terms], self.post_start[terms + 1]
        at = take_ranges(start, stop - start)
        at = at[bound[self.post_item[at] // BLOCK_ITEMS] >= THRESHOLD]
        scores = np.bincount(self.post_item[at], self.post_weight[at])
        return [(int(k), float(scores[k])) for k in np.flatnonzero(scores >= THRESHOLD)]

    def overlap(self, item: int, words: list[int]) -> float:
        """Share of the item's words in runs that ``words`` has too; 0 if its question or answer is mostly missing."""
        _, own, question = self.items[item]
        shared = np.zeros(len(own), bool)
        places = self.runs[item]
        for run in zip(*(words[k:] for k in range(RUN))):
            for k in places.get(run, ()):
                shared[k:k + RUN] = True
        parts = [p for p in (shared[:question], shared[question:]) if len(p)]
        return float(shared.mean()) if all(p.mean() >= PART_OVERLAP for p in parts) else 0.0

    def search(self, texts: list[str]) -> list[list[dict]]:
        """The items found in each text."""
        split = [words_of(t) for t in texts]
        counts = np.array([len(w) for w in split])
        numbers = map(self.terms.get, chain.from_iterable(split), repeat(0))  # 0: no word of any item
        ids = np.fromiter(numbers, np.int64, int(counts.sum()))
        first = np.cumsum(counts) - counts
        # Passages are made of two neighbouring steps; the first bound adds up each step's distinct terms.
        steps = np.maximum(1, -(-counts // STEP))
        step_of = np.cumsum(steps) - steps
        known = np.flatnonzero(ids)
        word_text = np.repeat(np.arange(len(texts)), counts)[known]
        step = step_of[word_text] + (known - first[word_text]) // STEP
        pairs = np.unique(step * len(self.most) + ids[known])
        text = np.repeat(np.arange(len(texts)), steps)
        start = first[text] + (np.arange(len(text)) - step_of[text]) * STEP
        end = np.minimum(start + PASSAGE, (first + counts)[text])
        both = np.append(text[1:] == text[:-1], False)
        found: list[dict[int, dict]] = [{} for _ in texts]
        for k in self._worth_scoring(pairs // len(self.most), pairs % len(self.most), both):
            terms = np.unique(ids[start[k]:end[k]])
            for item, score in self.retrieve(terms[terms > 0]):
                t, length = text[k], len(self.items[item][1])
                around = ids[max(first[t], start[k] - length):min(first[t] + counts[t], end[k] + length)].tolist()
                overlap = self.overlap(item, around)
                if overlap >= WHOLE_OVERLAP:
                    item_id = self.items[item][0]
                    known = found[t].get(item_id, {"score": 0.0, "overlap": 0.0})
                    found[t][item_id] = {"item_id": item_id, "score": max(score, known["score"]),
                                         "overlap": max(overlap, known["overlap"])}
        return [sorted(f.values(), key=lambda x: x["item_id"]) for f in found]


def _search(text: Column, items: list[tuple[int, str]], spread: Spread) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(items, spread)
        for batch in batches:
            texts = large_text(batch)
            yield pa.array([f for a, b in chunks(texts) for f in index.search(texts[a:b].to_pylist())], FOUND_TYPE)

    return F.arrow_udf(run, FOUND)(text)


def _words(texts: pa.Array) -> pa.Array:
    return pa.array([words_of(t) for t in texts.to_pylist()], pa.list_(pa.binary()))


def find_items(text: Column, benchmark: DataFrame) -> Column:
    """The items of ``benchmark`` (``item_id, text``) that each whole text holds, with score and overlap."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    items = materialise(items.withColumn("words", F.arrow_udf(_words, "array<binary>")("text")).where(F.size("words") >= RUN), "benchmark_items")
    n, mean, chars = items.agg(F.count(F.lit(1)), F.avg(F.size("words")), F.sum(F.length("text"))).first()
    if not n:
        return F.array().cast(FOUND)
    parts = -(-chars // INDEX_CHARS)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    terms = items.select(part.alias("part"), F.explode(F.array_distinct("words")).alias("term"))
    having = materialise(terms.groupBy("term").count(), "benchmark_terms")
    columns = []
    for k in range(parts):
        rows = items.where(part == k).select("item_id", "text").orderBy("item_id", "text").collect()
        own = having.join(terms.where(F.col("part") == k), "term", "left_semi").collect()
        columns.append(_search(text, [(r.item_id, r.text) for r in rows], Spread(n, mean, {bytes(r.term): r["count"] for r in own})))
    return F.concat(*columns)
