"""Spelling variants: words one edit apart, found with a bit-sliced index of the vocabulary."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.runs import materialise, run_starts, whole_runs

#: A word is a maximal run of these letters.
LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a task counts before it passes them on.
COUNTED = 50_000
#: Words of one length class that share a half; ``first_part`` and ``second_part`` divide large groups.
GROUP = ["shorter", "side", "half", "first_part", "second_part"]


def lower_ascii(text: str) -> str:
    """Lower-cases A to Z and nothing else."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """The words of the column ``text`` with at least ``shortest`` letters, and how often they occur.

    Letters are those of ``LETTERS``; A to Z are lower-cased. Words that occur fewer than
    ``least`` times in all texts together are left out. Null and empty texts have no words.
    Returns ``word`` and ``n``.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(f"[{LETTERS}]{{{shortest},}}")
        counts: Counter[str] = Counter()

        def taken() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(word.findall(lower_ascii(text.as_py())))
                if len(counts) > COUNTED:
                    yield taken()
        yield taken()

    parts = docs.where("text is not null").select("text").mapInArrow(counted, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class PositionIndex:
    """For each position and letter, the set of words that have the letter there.

    A set is one number with a bit for each word, so that a single operation advances the
    comparison with all words of the index.
    """

    def __init__(self, words: Iterable[str]):
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.of_length: dict[int, int] = defaultdict(int)
        self.all = 0
        for i, word in enumerate(words):
            bit = 1 << i
            self.all |= bit
            self.of_length[len(word)] |= bit
            for place in enumerate(word):
                self.at[place] |= bit

    def near(self, word: str, told_apart: int = 0) -> tuple[int, int, int]:
        """The words that differ from ``word`` by one edit: replaced, inserted and deleted letters.

        Words that share its first ``told_apart`` letters are left out, unless that is zero.
        """
        same, replaced, longer, shorter, known = self.all, 0, 0, 0, 0
        for i, letter in enumerate(word):
            here = self.at.get((i, letter), 0)
            longer = (longer | same) & self.at.get((i + 1, letter), 0)
            shorter = shorter & self.at.get((i - 1, letter), 0) | same
            replaced = replaced & here | same & ~here
            same &= here
            if i + 1 == told_apart:
                known = same
        size = len(word)
        return (replaced & self.of_length.get(size, 0) & ~known, (longer | same) & self.of_length.get(size + 1, 0) & ~known,
                shorter & self.of_length.get(size - 1, 0) & ~known)


def near_in_group(
    words: list[str], counts: list[int], parts: list[int], shorter: int, side: str, first_part: int, second_part: int,
) -> Iterator[tuple[str, int, int, str]]:
    """For each word of a group with near words in it: how many, and the most frequent one with its count.

    The words are sorted by falling count, then by letters, so the lowest bit of a set is its
    most frequent word.
    """
    index = PositionIndex(words)
    told_apart = shorter // 2 if side == "end" else 0
    others = {}
    if first_part != second_part:
        mine = sum(1 << i for i, part in enumerate(parts) if part == first_part)
        others = {first_part: index.all & ~mine, second_part: mine}
    for word, part in zip(words, parts, strict=True):
        replaced, longer, fewer = index.near(word, told_apart)
        found = (replaced | longer if len(word) == shorter else fewer) & others.get(part, index.all)
        if found:
            best = (found & -found).bit_length() - 1
            yield word, found.bit_count(), counts[best], words[best]


def near_words(words: DataFrame, part_words: int = 10_000) -> DataFrame:
    """For each word with near words: their number ``n_near``, and ``best``, the most frequent one, with ``best_n``.

    Words are near if one letter inserted, deleted or replaced turns one into the other. Then
    they share their first or their last half, counted on the shorter one, and only words
    that share a half are compared. A group of more than ``part_words`` words is dealt out in
    parts, and every two parts are compared in a task of their own.
    """
    size = F.length("word")
    classes = F.explode(F.array(size, size - 1))
    half = F.floor(F.col("shorter") / 2).cast("int")
    sides = F.explode(F.array(
        F.struct(F.lit("start").alias("side"), F.substring("word", F.lit(1), half).alias("half")),
        F.struct(F.lit("end").alias("side"), F.substring("word", F.col("size") - half + 1, half).alias("half"))))
    grouped = (
        words.select("word", "n", size.alias("size"), classes.alias("shorter"))
        .select("word", "n", "shorter", sides.alias("key")).select("word", "n", "shorter", "key.*")
        .where("half <> '' or side = 'start'")  # words of one letter have no halves to tell apart
    )
    key = GROUP[:3]
    sizes = grouped.groupBy(*key).agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / part_words).cast("int")
    dealt = (
        grouped.join(sizes.select(*key, parts.alias("parts")), key)
        .select("*", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(*key, F.least("part", "other").alias("first_part"), F.greatest("part", "other").alias("second_part"),
                "part", "word", "n")
    )

    def compared(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(batches, GROUP):
            starts = run_starts(frame, GROUP).tolist()
            words, counts, parts, classes, sides, first, second = (
                frame[c].to_list() for c in ("word", "n", "part", "shorter", "side", "first_part", "second_part"))
            found = [
                row for a, b in zip(starts, [*starts[1:], len(frame)], strict=True) if b - a > 1
                for row in near_in_group(words[a:b], counts[a:b], parts[a:b], classes[a], sides[a], first[a], second[a])]
            yield pd.DataFrame(found, columns=["word", "n_near", "best_n", "best"])

    found = (
        dealt.repartition(*GROUP).sortWithinPartitions(*GROUP, F.desc("n"), "word")
        .mapInPandas(compared, "word string, n_near bigint, best_n bigint, best string")
    )
    best = F.min(F.struct(-F.col("best_n"), "best"))["best"]
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.max("best_n").alias("best_n"), best.alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follows ``form`` from each ``word`` to the end; returns ``word`` and ``root``.

    Every pass doubles the length of the way that is covered. Forms grow more frequent on
    the way, so it has an end.
    """
    ways = materialise(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")))
    while not ways.where("open").isEmpty():
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = materialise(ways.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")))
    return ways.select("word", "root")


def variants(words: DataFrame, times: int = 2, part_words: int = 10_000) -> DataFrame:
    """Groups spelling variants: each word points to the common form that it probably stands for.

    ``words`` has distinct, non-null words ``word`` and their counts ``n``, as
    :func:`count_words` returns them. A word's ``form`` is the most frequent word one edit
    away (of equally frequent ones the first in code-point order), if it occurs at least
    ``times`` times as often; else null. ``root`` is where the forms lead in the end, the
    word itself if it has none. Also returns ``n``, ``n_near`` (all words one edit away) and
    ``form_n`` (how often the form occurs). An empty table gives no rows.
    """
    words = materialise(words.select("word", "n"))
    formed = F.col("best_n") >= times * F.col("n")
    judged = materialise(words.join(near_words(words, part_words), "word", "left").select(
        "word", F.when(formed, F.col("best")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(formed, F.col("best_n")).alias("form_n")))
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
