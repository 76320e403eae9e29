"""Token counts of a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: What stands for a space in the vocabulary.
SPACE = "▁"
#: How much less likely than the rarest piece an unknown character is.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a worker remembers at most.
REMEMBERED = 500_000


def unigram_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece file with their log-probabilities, in order of id.

    The scores of a unigram file are log-probabilities already. A BPE file scores its
    pieces by rank, 0, -1, -2 and so on; Zipf's law makes log-probabilities of them.
    Control, unknown and byte pieces don't match text and are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in plain]
    if all(float(s).is_integer() for s in scores):
        scores = [-math.log(2 - s) for s in scores]
    return [(model.id_to_piece(i), s) for i, s in zip(plain, scores, strict=True)]


class PieceCounter(dict):
    """The number of pieces in the best split of each word asked for.

    The best split has the highest sum of log-probabilities. Of splits that are equally
    good up to a position, the one whose last piece is longest stands. A character in no
    piece of its own may be unknown; unknown neighbours are one piece.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        size = len(word) + 1
        best, count, loose = [-math.inf] * size, [0] * size, [False] * size
        best[0] = 0.0
        strange = [i for i, c in enumerate(word) if c not in self.single]
        strange.append(size)
        after = iter(strange)
        pending = next(after)

        def pass_unknown(at: int) -> None:
            total = best[at] + self.unknown
            if total > best[at + 1]:
                best[at + 1], count[at + 1], loose[at + 1] = total, count[at] + (not loose[at]), True

        # Matches come by their end, the longest first; an unknown character comes after those that end with it.
        for last, (length, score) in self.pieces.iter(word):
            while pending < last:
                pass_unknown(pending)
                pending = next(after)
            start = last + 1 - length
            total = best[start] + score
            if total > best[last + 1]:
                best[last + 1], count[last + 1] = total, count[start] + 1
        while pending < size:
            pass_unknown(pending)
            pending = next(after)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = pieces = count[-1]
        return pieces


@lru_cache(maxsize=2)
def counter(model_file: str) -> PieceCounter:
    return PieceCounter(unigram_vocabulary(model_file))


def count_tokens(text: Column, model_file: str) -> Column:
    """How many pieces of the unigram vocabulary in ``model_file`` a whole text takes.

    Every space begins a new word, as does the start of the text, and pieces don't reach
    over words. Null and empty texts take none.
    """

    def words(text: str) -> list[str]:
        plain = text.replace(SPACE, " ").removeprefix(" ")
        return (SPACE + plain.replace(" ", " " + SPACE)).split(" ")

    @F.pandas_udf(LongType())
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = counter(model_file)
        for texts in batches:
            yield pd.Series(np.array([
                sum(map(known.__getitem__, words(text))) if text else 0 for text in texts], dtype=np.int64))

    return pieces(text)
