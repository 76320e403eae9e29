"""Packing tokenized documents into fixed-length training sequences of balanced cost."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies split text before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_level_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, for tiktoken, which gives the same ids faster.

    Such files write each byte as a printable character: printable Latin-1 characters
    stand for themselves, the other bytes for the characters from 256 on.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    octet = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(octet[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(tokenizer_file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def attention_cost(tokens: np.ndarray | int, linear: float) -> np.ndarray | float:
    """What a piece costs to train on: a part in proportion to its tokens and one to their pairs."""
    return linear * tokens + tokens * tokens


class Packer:
    """Cuts and places the documents of one partition.

    Whole sequences are cut off long documents at once. What remains waits in a pool of
    bounded size, which is then packed by descending length: each remainder goes to the
    sequence of the lowest cost that has room for it, or is cut where none has.
    """

    def __init__(self, length: int, linear: float, first_sequence: int):
        self.length, self.linear, self.next = length, linear, first_sequence
        self.pool: list[tuple[str | None, int, np.ndarray, int]] = []
        self.rows: list[tuple] = []

    def place(self, doc: str | None, start: int, ids: np.ndarray, total: int, sequence: int, offset: int) -> None:
        self.rows.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))

    def add(self, doc: str | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            self.place(doc, start, ids[start:start + self.length], len(ids), self.next, 0)
            self.next += 1
        if whole < len(ids):
            self.pool.append((doc, whole, ids[whole:].copy(), len(ids)))

    def pack(self) -> None:
        """Fills as many whole sequences as the pool allows and keeps the rest, less than one, in it."""
        count = sum(len(p[2]) for p in self.pool) // self.length
        if not count:
            return
        waiting = sorted(self.pool, key=lambda p: (-len(p[2]), p[0] or "", p[1]))
        cost, room, self.pool = np.zeros(count), np.full(count, self.length), []
        for doc, start, ids, total in waiting:
            while len(ids):
                fits = np.where(room >= len(ids), cost, np.inf)
                best = int(fits.argmin())
                if fits[best] == np.inf:
                    best = int(np.where(room > 0, cost, np.inf).argmin())
                    if not room[best]:
                        self.pool.append((doc, start, ids, total))
                        break
                piece = ids[:room[best]]
                self.place(doc, start, piece, total, self.next + best, int(self.length - room[best]))
                cost[best] += attention_cost(len(piece), self.linear)
                room[best] -= len(piece)
                start, ids = start + len(piece), ids[len(piece):]
        self.next += count

    def finish(self) -> None:
        """Lays the last tokens out in sequences whose lengths are powers of two, which need no padding."""
        self.pack()
        left = sum(len(p[2]) for p in self.pool)
        room = 0
        for doc, start, ids, total in self.pool:
            while len(ids):
                if not room:
                    size = room = 1 << (left.bit_length() - 1)
                    self.next += 1
                piece = ids[:room]
                self.place(doc, start, piece, total, self.next - 1, size - room)
                room, left = room - len(piece), left - len(piece)
                start, ids = start + len(piece), ids[len(piece):]
        self.pool = []

    def taken(self) -> pd.DataFrame:
        columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        rows, self.rows = pd.DataFrame(self.rows, columns=columns), []
        return rows


def pack(
    docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0, pool_documents: int = 2000,
    linear: float = 4096.0,
) -> DataFrame:
    """Packs every token of ``docs`` (``doc_id``, ``text``) into sequences of ``length`` tokens.

    A document's tokens are the ids of its text by ``tokenizer_file``, a byte-level BPE in
    the ``tokenizers`` format, then ``end_id``; null and empty texts have only that. Null and
    repeated ids are kept as they are. Returns one row per piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    (where it begins in the sequence). Each token lies in exactly one piece. All sequences
    are full but for a partition's last few, whose lengths are powers of two.

    ``linear`` weighs a token's own cost against its attention to another token. Documents
    are packed where they are read, without a shuffle; a task holds the remainders of
    ``pool_documents`` documents, each shorter than a sequence. A repeated task gives the
    same sequences, which are numbered by partition.
    """

    def packed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_level_encoding(tokenizer_file)
        packer = Packer(length, linear, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoding.encode(text, allowed_special="all") if text else []
                ids.append(end_id)
                packer.add(doc, np.array(ids, dtype="<u4"))
                if len(packer.pool) >= pool_documents:
                    packer.pack()
                if len(packer.rows) >= pool_documents:
                    yield packer.taken()
        packer.finish()
        yield packer.taken()

    # Ids pass pandas as text, which would round large ones beside a null.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        packed,
        "doc_id string, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    ).withColumn("doc_id", F.col("doc_id").cast("bigint"))
