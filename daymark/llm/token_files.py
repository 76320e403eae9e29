"""Token ids of a corpus in compact files: patched frame-of-reference blocks in document order.

A block holds up to ``BLOCK`` ids as differences from its smallest one. They are packed at
a width that most of them fit; the high bits of the others stand in a list behind them::

    smallest id (4 bytes), width (1), exceptions (2), packed low bits,
    places of the exceptions (2 each), their high bits (4 each); little-endian

Blocks lie in segments, the rows of a Parquet table. A segment holds whole documents:
``part`` and ``first`` give its place among all ids, ``blocks`` the byte at which each block
starts, ``doc_ids`` and ``doc_tokens`` its documents. Spark commits the files, so lost tasks leave no
trace, and they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.llm.packing import byte_level_encoding

BLOCK = 4096
HEADER = struct.Struct("<IBH")
SEGMENT = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("ids", pa.binary()),
    ("blocks", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int32())),
])
SEGMENT_SQL = (
    "part int, first bigint, n_ids bigint, ids binary, blocks array<int>, doc_ids array<bigint>, doc_tokens array<int>")
DOCUMENT = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("first", pa.int64()), ("ids", pa.binary())])


def pack_block(ids: np.ndarray, share: float) -> bytes:
    """One block; ``share`` of its ids fit the packed width."""
    low = int(ids.min())
    above = (ids - low).astype("<u4")
    width = int(np.quantile(above, share, method="higher")).bit_length()
    bits = np.unpackbits(above.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    places = np.flatnonzero(above >> np.uint64(width))
    return b"".join((
        HEADER.pack(low, width, len(places)), np.packbits(bits[:, :width], bitorder="little").tobytes(),
        places.astype("<u2").tobytes(), (above[places] >> np.uint64(width)).astype("<u4").tobytes()))


def unpack_block(data: bytes, start: int, count: int) -> np.ndarray:
    """The ``count`` ids of the block that starts at byte ``start``."""
    low, width, exceptions = HEADER.unpack_from(data, start)
    start += HEADER.size
    size = (count * width + 7) // 8
    bits = np.zeros((count, 32), np.uint8)
    packed = np.frombuffer(data, np.uint8, size, start)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    places = np.frombuffer(data, "<u2", exceptions, start + size)
    high = np.frombuffer(data, "<u4", exceptions, start + size + 2 * exceptions)
    ids[places] |= (high.astype(np.uint64) << np.uint64(width)).astype(np.uint32)
    return ids + np.uint32(low)


def pack(ids: np.ndarray, share: float = 0.98) -> tuple[bytes, list[int]]:
    """Packs unsigned 32-bit ids; returns the bytes and where each block starts in them."""
    blocks = [pack_block(ids[i:i + BLOCK], share) for i in range(0, len(ids), BLOCK)]
    return b"".join(blocks), [0, *np.cumsum([len(b) for b in blocks[:-1]], dtype=int).tolist()] if blocks else []


def unpack(data: bytes, blocks: list[int], n_ids: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` of a segment with ``n_ids``; only their blocks are read."""
    stop = n_ids if stop is None else min(stop, n_ids)
    if start >= stop:
        return np.zeros(0, "<u4")
    first = start // BLOCK
    read = [
        unpack_block(data, blocks[i], min(BLOCK, n_ids - i * BLOCK)) for i in range(first, (stop - 1) // BLOCK + 1)]
    return np.concatenate(read)[start - first * BLOCK:stop - first * BLOCK]


def write(
    docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2, segment_ids: int = 1 << 18, share: float = 0.98,
) -> None:
    """Writes the token ids of ``docs`` (``doc_id``, ``text``) to a new folder ``path``, in ascending ``doc_id`` order.

    A document's ids are those of its text by ``tokenizer_file``, a byte-level BPE in the
    ``tokenizers`` format, then ``end_id``; null and empty texts have only that. Rows that
    repeat a ``doc_id`` stay apart, null ids come first, and an empty table gives a table
    without rows. A segment is closed at ``segment_ids``. ``share`` of a block's ids fit its
    packed width.
    """

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(tokenizer_file)
        part, first = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        texts: list[np.ndarray] = []
        held = 0

        def segment() -> pa.RecordBatch:
            data, blocks = pack(np.concatenate(texts), share)
            row = (part, first, held, data, blocks, names, [len(t) for t in texts])
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SEGMENT, strict=True)], schema=SEGMENT)

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoding.encode(text.as_py() or "", allowed_special="all")
                names.append(doc.as_py())
                texts.append(np.array([*ids, end_id], "<u4"))
                held += len(ids) + 1
                if held >= segment_ids:
                    yield segment()
                    first, held, names, texts = first + held, 0, [], []
        if texts:
            yield segment()

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encoded, SEGMENT_SQL).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder that :func:`write` filled, a row each.

    Returns ``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit).
    """
    segments = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part, of which there are as many as tasks that wrote.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, n_ids, data, blocks, names, sizes = (batch[name][row].as_py() for name in SEGMENT.names)
                ids = unpack(data, blocks, n_ids).tobytes()
                ends = np.cumsum(sizes).tolist()
                starts = [0, *ends[:-1]]
                columns = [names, [part] * len(names), [first + a for a in starts],
                           [ids[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, DOCUMENT, strict=True)], schema=DOCUMENT)

    documents = segments.mapInArrow(decoded, "doc_id bigint, part int, first bigint, ids binary")
    return documents.join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"),
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")
