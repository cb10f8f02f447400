"""Token counts under a unigram model, with work shared between words that start alike.

A text is cut at spaces into pre-tokens, each with the space before it. A
pre-token's tokens are the pieces of its likeliest segmentation, where piece
number ``r`` of the vocabulary has the log probability ``-ln(r + 2)``, as word
frequencies fall by Zipf's law. Pre-tokens go into a trie. The best score up to
a node depends only on the characters above it, so it is computed once for all
pre-tokens that share the prefix, and the end of a pre-token keeps its count.

A character that is no piece counts as one token for each of its UTF-8 bytes.
NULL and empty texts have no tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from colcensus.functions.udf_support import ship_by_value
from colcensus.llm.text import chunks, large_text

ship_by_value(__name__)

#: Text whose pre-tokens are inserted together.
BATCH_BYTES = 16_000_000
SPACE = "▁"
#: Pre-tokens remembered in a task; beyond it the memory starts anew.
REMEMBERED = 1_000_000


def unigram_scores(model: bytes) -> dict[str, float]:
    """Log probability of every piece of a vocabulary file, by its rank."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [sp.id_to_piece(i) for i in range(sp.vocab_size())
              if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
    return {piece: -math.log(rank + 2) for rank, piece in enumerate(pieces)}


class PrefixTrie:
    """The number of tokens of each pre-token, worked out branch by branch.

    New pre-tokens are inserted in sorted order, which visits their trie depth
    first: only the branch that leads to the latest one is held, with the best
    score and tokens of each node on it, and the next one goes on from the node
    where it leaves that branch.
    """

    def __init__(self, scores: dict[str, float]):
        # None marks a string that only ends some piece: a longer one may be a piece.
        self.pieces: dict[str, float | None] = {p[k:]: None for p in scores for k in range(len(p))} | scores
        self.unknown = min(scores.values(), default=0.0) - 10
        self.counts: dict[str, int] = {}

    def insert(self, words: set[str]) -> None:
        pieces, missing = self.pieces, 0.0  # 0 is no log probability of a piece
        last, best, tokens = "", [0.0], [0]
        for word in sorted(words):
            text = SPACE + word
            shared, most = 0, min(len(text), len(last))
            while shared < most and text[shared] == last[shared]:
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                score = count = None
                for start in range(end - 1, -1, -1):
                    own = pieces.get(text[start:end], missing)
                    if own is None:
                        continue
                    if own == missing:
                        break
                    total, more = best[start] + own, tokens[start] + 1
                    if score is None or total > score or total == score and more < count:
                        score, count = total, more
                if score is None:  # no piece ends here: the character is spelled in bytes
                    width = len(text[end - 1].encode())
                    score, count = best[end - 1] + self.unknown * width, tokens[end - 1] + width
                best.append(score)
                tokens.append(count)
            self.counts[word] = tokens[-1]
            last = text

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        split = [t.split(" ") if t else [] for t in texts]
        self.insert({w for words in split for w in words} - self.counts.keys())
        return [sum(map(self.counts.__getitem__, words)) for words in split]


def count_tokens(text: Column, model: bytes) -> Column:
    """The number of tokens of each whole text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = PrefixTrie(unigram_scores(model))
        for batch in batches:
            texts = large_text(batch)
            yield pa.array([n for a, b in chunks(texts, BATCH_BYTES) for n in trie.count(texts[a:b].to_pylist())],
                           pa.int64())

    return F.arrow_udf(run, "long")(text)
