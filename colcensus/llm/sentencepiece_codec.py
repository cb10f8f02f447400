"""Byte-pair encoding and decoding with a SentencePiece model, by vectorised merge rounds.

A text is cut into words: a run of spaces with the characters up to the next
space. No piece of a model goes past such a border, so each distinct word is
encoded once per task and looked up from then on. The new words of a batch are
merged together: their symbols lie in one flat array, every round finds the
best-ranked pair of each word, merges its places from left to right, closes the
gaps, and drops words in which no pair is left. Texts are read, new words merged
and results passed on in runs of bounded size, so a task holds little at a time.

The pieces and scores come from the model file, whose bytes travel with the
function; they are a few hundred kilobytes whatever the input is. Models must
split words at spaces, fall back to bytes and leave texts unnormalised;
:class:`PieceTable` refuses others. NULL counts as an empty text, which has no ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from colcensus.functions.udf_support import ship_by_value
from colcensus.llm.text import chunks, large_text, runs, take_ranges

ship_by_value(__name__)

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NO_RANK = np.iinfo(np.int32).max
#: Words remembered in a task; beyond it the memory starts anew.
REMEMBERED_WORDS = 400_000
#: Characters of new words merged together; the arrays of a round take about a hundred bytes for each.
MERGED_CHARS = 100_000
#: Bytes of text that are split into words, and ids that are turned into text, at a time.
ENCODED_BYTES, DECODED_IDS = 500_000, 100_000


class PieceTexts:
    """The UTF-8 text that each id stands for, all in one array."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        texts = [b"" if sp.is_control(i) or sp.is_unknown(i)
                 else bytes([int(sp.id_to_piece(i)[1:-1], 16)]) if sp.is_byte(i)
                 else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(sp.vocab_size())]
        self.lengths = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)


class PieceTable:
    """What a model says about symbols and pairs, as arrays."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.vocab_size()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(size)]
        pieces = {sp.id_to_piece(i): i for i in range(size) if not special[i]}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("the model has pieces that go past the end of a word")
        probe = "a  ﬁ\t１  b "
        if sp.decode(sp.encode(probe)) != probe:
            raise ValueError("the model changes texts before it encodes them")
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

        # Characters without a piece of their own get numbers after the pieces.
        self.chars = {p: i for p, i in pieces.items() if len(p) == 1}
        for char in sorted(set("".join(pieces)) - set(self.chars)):
            self.chars[char] = size + len(self.chars)
        self.size = size
        symbols = pieces | self.chars
        self.width = max(symbols.values()) + 2  # the last number stands for any other character
        scores = np.array([sp.get_score(i) for i in range(size)])
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        pairs = {symbols[p[:k]] * self.width + symbols[p[k:]]: i for p, i in pieces.items()
                 for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols}
        keys = np.array(sorted(pairs), np.int64)
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.merged = np.array([pairs[k] for k in keys] + [0], np.int32)
        self.ranks = np.append(ranks[self.merged[:-1]], NO_RANK).astype(np.int32)
        # Long runs of spaces repeat the longest piece of spaces, from the left.
        self.spaces = max([len(p) for p in pieces if not p.strip(SPACE)], default=1)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; ``NO_RANK`` where the pair isn't a piece."""
        key = left.astype(np.int64) * self.width + right
        at = np.searchsorted(self.keys[:-1], key)
        rank = np.where(self.keys[at] == key, self.ranks[at], NO_RANK)
        return rank, self.merged[at]


def merge_words(table: PieceTable, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``words`` in one array, and how many each has."""
    other = table.width - 1
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    text = "".join(words)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    distinct, inverse = np.unique(codes, return_inverse=True)
    sym = np.array([table.chars.get(chr(c), other) for c in distinct], np.int32)[inverse]
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes))  # of a symbol's first character, to find what other characters are
    done = []

    def pairs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of the symbols ``at`` with the next ones of their words."""
        following = np.minimum(at + 1, len(sym) - 1)
        ranks, pieces = table.lookup(sym[at], sym[following])
        ranks[(word[following] != word[at]) | (following == at)] = NO_RANK
        return ranks, pieces

    rank, merged = pairs(np.arange(len(sym))) if len(sym) else (sym, sym)
    while len(sym):
        same = word[1:] == word[:-1]
        first = np.flatnonzero(np.append(True, ~same))
        best = np.minimum.reduceat(rank, first)
        size = np.diff(np.append(first, len(sym)))
        live = np.repeat(best < NO_RANK, size)
        if not live.all():
            done.append((place[~live], word[~live], sym[~live]))
            sym, word, place, rank, merged = (x[live] for x in (sym, word, place, rank, merged))
            size, best = size[best < NO_RANK], best[best < NO_RANK]
            if not len(sym):
                break
        cur = np.repeat(best, size)
        at = np.flatnonzero(rank == cur)
        # In a run of overlapping pairs, every second one merges.
        head = np.append(True, np.diff(at) > 1)
        run_start = at[np.flatnonzero(head)][np.cumsum(head) - 1]
        at = at[(at - run_start) % 2 == 0]
        # A merge may make a pair that ranks as well or better: what stands to its right then waits.
        chosen = np.zeros(len(sym) + 2, bool)
        chosen[at] = True
        now = merged[at]
        before = np.maximum(at - 1, 0)
        joined = (at >= 2) & chosen[at - 2]
        left = np.where(joined, merged[at - 2], sym[before])
        right = np.minimum(at + 2, len(sym) - 1)
        made_left = np.where((at > 0) & (word[before] == word[at]), table.lookup(left, now)[0], NO_RANK)
        made_right = np.where((at + 2 < len(sym)) & (word[right] == word[at]),
                              table.lookup(now, sym[right])[0], NO_RANK)
        stops = np.minimum(made_left, made_right) <= cur[at]
        if stops.any():
            seen = np.cumsum(stops) - stops
            new_word = np.append(True, np.diff(word[at]) > 0)
            base = seen[np.flatnonzero(new_word)][np.cumsum(new_word) - 1]
            keep = seen == base
            at, now = at[keep], now[keep]
        sym[at] = now
        stay = np.ones(len(sym), bool)
        stay[at + 1] = False
        sym, word, place, rank, merged = (x[stay] for x in (sym, word, place, rank, merged))
        at = (np.cumsum(stay) - 1)[at]
        changed = np.concatenate([at, np.maximum(at - 1, 0)])  # only pairs with a new symbol change
        rank[changed], merged[changed] = pairs(changed)
    place, word, sym = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64),) * 3
    order = np.argsort(place, kind="stable")
    place, word, ids = place[order], word[order], sym[order]
    plain = ids < table.size
    if not plain.all():  # characters that aren't pieces: one id for each UTF-8 byte
        spelled = [table.byte_ids[list(chr(c).encode())] for c in codes[place[~plain]]]
        count = np.ones(len(ids), np.int64)
        count[~plain] = [len(b) for b in spelled]
        out = np.repeat(ids, count)
        out[np.repeat(~plain, count)] = np.concatenate(spelled)
        word, ids = np.repeat(word, count), out
    return ids.astype(np.int32), np.bincount(word.astype(np.int64), minlength=len(words))


class WordEncoder:
    """Encodes texts word by word and remembers the words it has met."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.known: dict[str, bytes] = {}  # the ids of each word, as 32-bit numbers

    def split(self, text: str) -> list[str]:
        """The words of a text, which starts with a space of its own."""
        if not text:
            return []
        if SPACE not in text and "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")  # the usual case: each word stands for itself after one space
        words = []
        for word in WORD.findall(SPACE + text.replace(" ", SPACE)):
            run = len(word) - len(word.lstrip(SPACE))
            whole = max(0, (run - 1) // self.table.spaces - 1)
            words += [SPACE * self.table.spaces] * whole
            words.append(word[whole * self.table.spaces:])
        return [w[1:] if len(w) > 1 and w[0] == SPACE and w[1] != SPACE else "\0" + w for w in words]

    def learn(self, new: list[str]) -> None:
        """Encode words and remember them."""
        ends = np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        for start, end in runs(np.append(0, ends), MERGED_CHARS):
            words = new[start:end]
            # After "\0" a word is spelled out; others have one space before them.
            ids, counts = merge_words(self.table, [w[1:] if w[0] == "\0" and len(w) > 1 and w[1] == SPACE
                                                   else SPACE + w for w in words])
            data, stops = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
            self.known.update(zip(words, (data[a:b] for a, b in zip([0, *stops], stops))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each has."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        split = [self.split(t) for t in texts]
        self.learn([w for w in dict.fromkeys(chain.from_iterable(split)) if w not in self.known])
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        return np.frombuffer(b"".join(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4


def read_model(path: str) -> bytes:
    """The bytes of a model file that the calling process can read."""
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column, model: bytes) -> Column:
    """The ids of each whole text as ``array<int>``, the same that the library gives, without begin or end ids."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(PieceTable(model))
        for batch in batches:
            texts = large_text(batch)
            for start, end in chunks(texts, ENCODED_BYTES):
                ids, counts = encoder.encode(texts[start:end].to_pylist())
                yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that each list of ids stands for; bytes that aren't UTF-8 become U+FFFD."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = PieceTexts(model)
        space = ord(" ")
        for batch in batches:
            counts = np.asarray(batch.value_lengths().fill_null(0)).astype(np.int64)
            for start, end in runs(np.append(0, np.cumsum(counts)), DECODED_IDS):
                values = np.asarray(batch[start:end].flatten())
                lengths = pieces.lengths[values]
                raw = pieces.bytes[take_ranges(pieces.starts[values], lengths)].tobytes()
                before = np.append(0, np.cumsum(lengths))
                ends = np.cumsum(counts[start:end])
                out = []
                for a, b in zip(before[ends - counts[start:end]].tolist(), before[ends].tolist()):
                    a += a < b and raw[a] == space  # the space that encoding put before the text
                    out.append(raw[a:b].decode("utf-8", "replace"))
                yield pa.array(out, pa.string())

    return F.arrow_udf(run, "string")(ids)
