"""Small helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from colcensus.functions.udf_support import ship_by_value

ship_by_value(__name__)

#: Text handled at a time inside a task; bounds the arrays that numpy builds from it.
CHUNK_BYTES = 2_000_000


def large_text(texts: pa.Array) -> pa.Array:
    """The texts as an Arrow array with 64-bit offsets, starting at offset 0, NULL read as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    return texts if texts.offset == 0 else pa.concat_arrays([texts])


def offsets_of(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)


def runs(offsets: np.ndarray, size: int):
    """``(first row, past last row)`` of runs of rows that take up ``size`` together, or one row that takes more."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end
        start = end


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES):
    """``(first row, past last row)`` of runs of texts that hold about ``chunk_bytes`` together."""
    return runs(offsets_of(texts), chunk_bytes)


def flat_bytes(texts: pa.Array, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of rows ``start`` to ``end`` in one array, and each row's offset in it."""
    offsets = offsets_of(texts)[start:end + 1]
    data = texts.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def take_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` of every range, one after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


# A fixed odd multiplier for polynomial hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


class RangeHasher:
    """Hashes of many byte ranges of one array, each in constant time.

    Keeps prefix sums of ``(byte + 1) * BASE**i``; the difference of two, scaled
    back by the start's power, depends only on the bytes between them.
    """

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        back = np.full(len(data) + 1, INVERSE, np.uint64)
        back[0] = 1
        np.multiply.accumulate(back, out=back)
        self.back = back
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        return mix(h + (ends - starts).astype(np.uint64))
