"""Conversations as training text, with a mask over the tokens to learn from."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TURNS = "array<struct<role: string, text: string>>"
#: Conversations whose tokens a task holds before it passes them on.
TOGETHER = 64


def escape(text: str) -> str:
    r"""Adds a backslash inside every ``<|``, ``<\|``, ``<\\|`` and so on, so no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undoes :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: Iterable[tuple[str, str]], mark: str, learn_role: str) -> tuple[str, list[tuple[int, int]]]:
    """One string for all turns, and where in it the texts of ``learn_role`` are.

    Each turn is its role, the mark, its text and the mark again.
    """
    parts, spans, length = [], [], 0
    for role, text in turns:
        name, body = escape(role), escape(text)
        begin = length + len(name) + len(mark)
        length = begin + len(body) + len(mark)
        parts += [name, mark, body, mark]
        if role == learn_role:
            spans.append((begin, begin + len(body)))
    return "".join(parts), spans


def tokens_within(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens, given their sorted begin and end offsets, overlap one of the sorted spans."""
    if not len(spans) or not len(offsets):
        return np.zeros(len(offsets), dtype=bool)
    before = np.searchsorted(spans[:, 0], offsets[:, 1], side="left") - 1
    return (before >= 0) & (offsets[:, 0] < spans[before, 1]) & (offsets[:, 1] > offsets[:, 0])


def stretches(offsets: np.ndarray, mask: np.ndarray) -> list[tuple[int, int]]:
    """Where in the text the runs of masked tokens begin and end."""
    edge = np.flatnonzero(np.diff(np.r_[False, mask, False].astype(np.int8)))
    return [(int(offsets[a, 0]), int(offsets[b - 1, 1])) for a, b in zip(edge[::2], edge[1::2], strict=True)]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def format_conversations(
    turns: DataFrame, tokenizer_file: str, mark: str = "<|endoftext|>", learn_role: str = "assistant",
) -> DataFrame:
    """Turns each conversation into one training text with a loss mask.

    ``turns`` has a row per turn: ``conv_id``, ``turn``, ``role``, ``text``; other columns are
    ignored. Returns one row per conversation: ``conv_id``, ``formatted``, ``token_ids``,
    ``loss_mask`` (1 for tokens to learn from, 0 for the rest) and ``loss_spans`` (begin and
    end of each masked stretch in ``formatted``, in code points).

    Turns follow their number; null numbers come first, and equal ones are ordered by role
    and text. Repeated rows are turns of their own, and turns with a null ``conv_id`` form a
    conversation. Null roles and texts are empty. ``mark``
    must be a special token of the tokenizer: it is never merged with the text beside it, so
    masked tokens cover exactly the texts of ``learn_role``. Control strings inside roles and
    texts are escaped; :func:`read_turns` restores them.
    """
    ordered = (
        turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
        .select(F.col("conv_id").cast("string"), F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    )

    def formatted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_file)
        if mark not in {t.content for t in tokenizer.get_added_tokens_decoder().values()}:
            raise ValueError(f"{mark!r} is not a special token of {tokenizer_file}")
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                yield encoded(batch.iloc[start:start + TOGETHER], tokenizer)

    def encoded(part: pd.DataFrame, tokenizer: Tokenizer) -> pd.DataFrame:
        rows = []
        for conversation, roles, said in part[["conv_id", "roles", "texts"]].itertuples(index=False):
            text, spans = render(zip(roles, said, strict=True), mark, learn_role)
            found = tokenizer.encode(text, add_special_tokens=False)
            offsets = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)
            mask = tokens_within(offsets, np.array(spans, dtype=np.int64).reshape(-1, 2))
            masked = [{"begin": a, "end": b} for a, b in stretches(offsets, mask)]
            rows.append((conversation, text, np.array(found.ids, dtype=np.int32), mask.astype(np.int8), masked))
        return pd.DataFrame(rows, columns=["conv_id", "formatted", "token_ids", "loss_mask", "loss_spans"])

    # Ids pass pandas as text, which would round large ones beside a null.
    return ordered.mapInPandas(
        formatted,
        "conv_id string, formatted string, token_ids array<int>, loss_mask array<tinyint>,"
        " loss_spans array<struct<begin: bigint, end: bigint>>",
    ).withColumn("conv_id", F.col("conv_id").cast("bigint"))


def read_turns(formatted: Column, mark: str = "<|endoftext|>") -> Column:
    """The roles and texts of a formatted conversation, as they were before escaping."""

    @F.pandas_udf(TURNS)
    def turns(texts: pd.Series) -> pd.Series:
        parts = (t.split(mark)[:-1] for t in texts)
        return pd.Series([
            [{"role": unescape(r), "text": unescape(b)} for r, b in zip(p[::2], p[1::2], strict=True)] for p in parts])

    return turns(formatted)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping, with nothing between its stretches."""

    @F.pandas_udf("string")
    def learned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(["".join(unescape(t[x["begin"]:x["end"]]) for x in s) for t, s in zip(texts, spans, strict=True)])

    return learned(formatted, loss_spans)
