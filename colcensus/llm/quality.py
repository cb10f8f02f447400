"""Text quality by the votes of labelled neighbours in a latent-semantic space.

The terms of a text are its runs of three bytes, hashed into ``TERMS`` counters.
A word that repeats the one before it counts as the term "again" instead, so
that stuttering texts resemble each other whatever word they repeat. Counts are
dampened, weighted by how rare a term is among the labelled texts, and projected
on the ``DIMENSIONS`` strongest directions of those texts.

The labelled vectors go to every task. Each text is compared with all of them,
block by block, by exact cosine, and the ``NEIGHBOURS`` nearest vote with a
weight that grows with their similarity. The weights of either label are
balanced, since good texts are far more common than poor ones.

The model is fitted in the calling process on a bounded sample of labelled rows
(``Sampling``); every whole text is scored, in the tasks. NULL counts as empty.
A text without any term (fewer than three bytes) is near to nothing and gets the
share of good texts in the sample. With labels of one kind every score is 0 or 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colcensus.functions.udf_support import ship_by_value
from colcensus.llm.text import chunks, flat_bytes, large_text

ship_by_value(__name__)

TERMS, AGAIN = 4096, 0
DIMENSIONS, NEIGHBOURS, SHARPNESS = 32, 15, 8
#: How much more a repeated word weighs than another term.
AGAIN_WEIGHT = 4
#: Texts handled together, and bytes of a very long text.
BLOCK_TEXTS, PIECE_BYTES = 256, 2_000_000

_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass(frozen=True)
class Sampling:
    """Bounds of the labelled sample, taken by the hash of the document id."""

    good: int = 2400
    poor: int = 1600
    longest: int = 30_000  # characters; longer labelled texts are left out of the sample


@dataclass(frozen=True)
class Model:
    weights: np.ndarray  # of terms
    directions: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled texts x dimensions
    good: np.ndarray  # their labels
    share: float  # of good texts in the sample


def _count(data: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Counts of terms for each row; ``row`` tells the row of each byte."""
    if len(data) < 3:
        return np.zeros((rows, TERMS))
    wide = data.astype(np.uint32)
    code = (wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]) * np.uint32(2654435761)
    term = (code >> np.uint32(8)) % np.uint32(TERMS - 1) + np.uint32(1)
    inside = row[:-2] == row[2:]

    space = _SPACES[data[:-2]]
    start = np.flatnonzero(~space & np.append(True, space[:-1] | (row[1:-2] != row[:-3])))
    if len(start):
        # A word's hash also covers the space after it and the next letter: the last of equal words differs.
        hashed = np.add.reduceat(np.where(space, 0, code.astype(np.uint64) * code), start)
        again = np.append(False, (hashed[1:] == hashed[:-1]) & (row[start[1:]] == row[start[:-1]]))
        inside[start[0]:] &= ~np.repeat(again, np.diff(np.append(start, len(code))))
        repeated = np.bincount(row[start[again]], minlength=rows)
    else:
        repeated = np.zeros(rows)
    key = row[:-2][inside] * TERMS + term[inside]
    out = np.bincount(key, minlength=rows * TERMS).reshape(rows, TERMS)
    out[:, AGAIN] = repeated
    return out


def term_weights(texts: pa.Array) -> Iterator[np.ndarray]:
    """Dampened term counts of runs of texts, a row for each text."""
    for a, b in chunks(texts):
        for first in range(a, b, BLOCK_TEXTS):
            last = min(b, first + BLOCK_TEXTS)
            data, offsets = flat_bytes(texts, first, last)
            row = np.repeat(np.arange(last - first), np.diff(offsets))
            # Only a text that is alone here can be longer than a piece, so its cuts don't depend on others.
            counts = sum((_count(data[k:k + PIECE_BYTES], row[k:k + PIECE_BYTES], last - first)
                          for k in range(0, len(data), PIECE_BYTES)), np.zeros((last - first, TERMS)))
            out = np.log1p(counts, dtype=np.float32)
            out[:, AGAIN] *= AGAIN_WEIGHT
            yield out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_texts(texts: list[str], good: list[int]) -> Model | float:
    """A model of labelled texts; a constant score if there is only one label, 1 if there is none."""
    if len(set(good)) < 2:
        return float(good[0]) if good else 1.0
    x = np.concatenate(list(term_weights(large_text(pa.array(texts, pa.large_string())))))
    weights = (np.log((1 + len(x)) / (1 + (x > 0).sum(0))) + 1).astype(np.float32)
    x *= weights
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    # Randomised range finding: the strongest directions stand out after a few products.
    basis = np.random.default_rng(0).standard_normal((TERMS, DIMENSIONS + 16)).astype(np.float32)
    for _ in range(5):
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    directions = (basis @ np.linalg.svd(x @ basis, full_matrices=False)[2].T)[:, :DIMENSIONS]
    labels = np.array(good, np.float32)
    return Model(weights, directions, _unit(x @ directions), labels, float(labels.mean()))


def vote(model: Model, x: np.ndarray) -> np.ndarray:
    """Scores of texts by their dampened term counts."""
    near = _unit((x * model.weights) @ model.directions) @ model.vectors.T
    most = min(NEIGHBOURS, near.shape[1])
    best = np.argpartition(-near, most - 1, axis=1)[:, :most]
    weight = np.take_along_axis(near, best, 1).clip(0).astype(np.float64) ** SHARPNESS
    good = model.good[best]
    votes = weight * np.where(good == 1, 0.5 / model.share, 0.5 / (1 - model.share))
    total = votes.sum(1)
    score = np.where(total > 1e-12, (votes * good).sum(1) / np.maximum(total, 1e-12), model.share)
    return score.round(6)  # products of matrices differ in their last digits from one batch to the next


def fit(documents: DataFrame, labels: DataFrame, sampling: Sampling = Sampling()) -> Model | float:
    """Fit on the labelled rows (``doc_id, quality``) whose text is in ``documents``."""
    known = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IS NOT NULL")
    picked = [known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for quality, most in ((1, sampling.good), (0, sampling.poor))]
    # The sample has a fixed size, so it may go to every task.
    rows = (documents.select("doc_id", "text").where(F.length("text") <= sampling.longest)
            .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").collect())
    rows.sort(key=lambda r: (r.doc_id, r.text, r.quality))
    return fit_texts([r.text for r in rows], [r.quality for r in rows])


def share_model(sc: SparkContext, model: Model | float) -> Broadcast:
    """Send the labelled vectors to the executors once; their number is bounded by ``Sampling``."""
    return sc.broadcast(model if isinstance(model, float) else vars(model))


def score(text: Column, model: Broadcast) -> Column:
    """The quality of each whole text, from 0 to 1; 0.5 and more means good."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = model.value if isinstance(model.value, float) else Model(**model.value)
        for batch in batches:
            if isinstance(known, float):
                yield pa.array(np.full(len(batch), known))
            else:
                parts = [vote(known, x) for x in term_weights(large_text(batch))]
                yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return F.arrow_udf(run, "double")(text)
