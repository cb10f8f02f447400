"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained, which share a base of ordinary text and
differ in their ends: one ends with words that lean to toxic documents, the
other with ordinary words. A toxic passage compresses shorter with the first.
Each text is cut into windows of a few words; how much the lengths differ over
all windows of a text is summed up in a few numbers, which a logistic
regression, fitted on labelled texts that built no dictionary, turns into a
score. The cut at 0.5 is therefore calibrated on labels.

The model is fitted in the calling process on a bounded sample of labelled rows
(``Sampling``); every whole text is scored, in the tasks. NULL counts as an
empty text, and an empty text gets the score of one window without any
difference. With labels of only one kind every score is 0 (none toxic) or 1.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colcensus.functions.udf_support import ship_by_value

ship_by_value(__name__)

WINDOW_WORDS = 8
STEM_BYTES = range(4, 9)
BASE_BYTES, END_BYTES = 32_768, 600


@dataclass(frozen=True)
class Sampling:
    """Bounds of the labelled sample, taken by the hash of the document id.

    Of sampled texts with the same first or last six words only one is used, and
    the ordinary dictionary is trained on at most 100,000 of their windows.
    """

    toxic: int = 2400
    ordinary: int = 4800
    longest: int = 30_000  # characters; longer labelled texts are left out of the sample


@dataclass(frozen=True)
class Model:
    ordinary: bytes
    toxic: bytes
    weights: tuple  # of the standardised features, the constant last
    centre: tuple
    spread: tuple
    constant: float | None = None  # the score of every text, if there was nothing to tell apart


def windows(text: str) -> list[bytes]:
    """Runs of ``WINDOW_WORDS`` words in lower case, with spaces around; one empty run for no words."""
    words = text.lower().encode().split()
    return [b" ".join([b"", *words[i:i + WINDOW_WORDS], b""]) for i in range(0, max(1, len(words)), WINDOW_WORDS)]


class Comparer:
    def __init__(self, ordinary: bytes, toxic: bytes):
        self.both = [self._compressor(d) for d in (ordinary, toxic)]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        shared = zstandard.ZstdCompressionDict(content)
        shared.precompute_compress(level=3)
        return zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=False,
                                        write_checksum=False, write_dict_id=False)

    def features(self, text: str) -> list[float]:
        ordinary, toxic = (c.compress for c in self.both)
        gain = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows(text)], float)
        root = np.sqrt(len(gain))
        strong = int((gain >= 3).sum())
        return [gain.mean(), gain.max(), np.sort(gain)[-3:].mean(), (gain >= 1).mean(), (gain >= 2).mean(),
                (gain >= 3).mean(), (gain >= 4).sum() / root, gain.sum() / root, np.log(len(gain)), min(6, strong)]


def _stems(text: bytes) -> set[bytes]:
    return {w[:k] for w in set(text.split()) for k in STEM_BYTES if len(w) >= k}


def _distinct(texts: list[str]) -> list[bytes]:
    """Lower-cased texts without copies: only the first of those with the same first or last words stays."""
    seen, out = set(), []
    for text in texts:
        words = text.lower().split()
        ends = {("first", *words[:6]), ("last", *words[-6:])}
        if not ends & seen:
            out.append(" ".join(words).encode())
        seen |= ends
    return out


def _base(texts: list[bytes]) -> bytes:
    """A dictionary trained on windows of ordinary texts; the windows themselves if they are too few to train on."""
    samples = [w for t in texts for w in windows(t.decode())]
    random.Random(0).shuffle(samples)
    samples = samples[:100_000]
    try:
        return zstandard.train_dictionary(BASE_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-BASE_BYTES:]


def _end(words: Counter) -> bytes:
    """The most frequent entries in ``END_BYTES``; the first lies at the end, where references are shortest."""
    out = b""
    for word, _ in sorted(words.items(), key=lambda x: (-x[1], x[0])):
        if len(out) + len(word) > END_BYTES:
            break
        if word not in out:
            out = word + out
    return out


def _leaning(toxic: list[bytes], ordinary: list[bytes]) -> Counter:
    """Words of toxic texts whose first letters are at least five times as common there as elsewhere."""
    in_toxic, in_ordinary = (Counter(s for t in texts for s in _stems(t)) for texts in (toxic, ordinary))
    rate = (len(ordinary) + 1) / (len(toxic) + 1)
    least = max(2, len(toxic) // 70)
    stems = {s for s, n in in_toxic.items() if n >= least and (n + .5) / (in_ordinary[s] + .5) * rate > 5}
    found = Counter()
    for text in toxic:
        for word in text.split():
            known = [k for k in STEM_BYTES if word[:k] in stems]
            if known:
                whole = known[-1] in (len(word), STEM_BYTES[-1])
                found[b" " + (word + b" " if whole else word[:known[-1]])] += 1
    return found


def fit_texts(toxic: list[str], ordinary: list[str]) -> Model:
    """Fit dictionaries on every second text and the calibration on the others."""
    toxic, ordinary = _distinct(toxic), _distinct(ordinary)
    if len(toxic) < 2 or len(ordinary) < 2:
        return Model(b"", b"", (), (), (), float(len(toxic) > len(ordinary)))
    base = _base(ordinary[::2])
    plain = Counter(b" " + w + b" " for t in ordinary[::2] for w in t.split())
    ends = _end(plain), _end(_leaning(toxic[::2], ordinary[::2]))
    dictionaries = [base + end for end in ends]
    comparer = Comparer(*dictionaries)
    x = np.array([comparer.features(t.decode()) for t in [*toxic[1::2], *ordinary[1::2]]])
    y = np.repeat([1.0, 0.0], [len(toxic[1::2]), len(ordinary[1::2])])
    centre, spread = x.mean(0), x.std(0)
    spread[spread < 1e-6] = 1  # a feature that never varied tells nothing about texts where it does
    z = np.column_stack([(x - centre) / spread, np.ones(len(x))])
    weights = np.zeros(z.shape[1])
    for _ in range(30):  # Newton's method; the penalty keeps every step defined
        p = _sigmoid(z @ weights)
        slope = z.T @ (p - y) + weights
        weights -= np.linalg.solve((z.T * (p * (1 - p))) @ z + np.eye(len(weights)), slope)
    return Model(*dictionaries, tuple(weights), tuple(centre), tuple(spread))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(documents: DataFrame, labels: DataFrame, sampling: Sampling = Sampling()) -> Model:
    """Fit on the labelled rows (``doc_id, toxic``) whose text is in ``documents``."""
    spark = documents.sparkSession
    known = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    ids = []
    for toxic, most in ((1, sampling.toxic), (0, sampling.ordinary)):
        rows = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        ids += [(r.doc_id, toxic) for r in rows.collect()]
    if not ids:
        return Model(b"", b"", (), (), (), 0.0)
    picked = spark.createDataFrame(ids, "doc_id bigint, toxic int")  # at most as many rows as the sample has
    rows = (documents.select("doc_id", "text").where(F.length("text") <= sampling.longest)
            .join(F.broadcast(picked), "doc_id").collect())
    rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.doc_id))
    return fit_texts([r.text for r in rows if r.toxic], [r.text for r in rows if not r.toxic])


def score(text: Column, model: Model) -> Column:
    """The toxicity of each whole text, from 0 to 1; 0.5 and more means toxic."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        comparer = None if model.constant is not None else Comparer(model.ordinary, model.toxic)
        for batch in batches:
            if comparer is None:
                yield pa.array(np.full(len(batch), model.constant))
                continue
            x = np.array([comparer.features(t.as_py() or "") for t in batch]).reshape(-1, len(model.centre))
            z = (x - np.array(model.centre)) / np.array(model.spread)
            yield pa.array(_sigmoid((z * np.array(model.weights[:-1])).sum(axis=1) + model.weights[-1]))

    return F.arrow_udf(run, "double")(text)
