"""K-means on integer vectors that skips most distances and is exact all the same.

Each vector remembers its nearest centroid, the second nearest, an upper bound of the
distance to the first and a lower bound of that to all others. Centroids that move widen
the bounds. Only where they overlap is a vector compared anew: from the closer one of the
two remembered centroids outwards, in order of distance from it, within a ball that shrinks
with every closer centroid found. Distances that decide are computed in integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm.runs import materialise
from daymark.plans import warehouse as W

#: Vectors in a row of the table of blocks.
BLOCK = 128
#: Larger components could overflow the sum of squares.
LARGEST = 1 << 27
#: What a vector remembers.
MEMORY = np.dtype([("nearest", "<i4"), ("second", "<i4"), ("upper", "<f8"), ("lower", "<f8")])
#: More than rounding can add to a bound.
MARGIN = 1e-3
FAR = np.iinfo(np.int64).max


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """The centroids of a round, how far they are from each other, and how far they have moved."""

    def __init__(self, places: np.ndarray, earlier: np.ndarray | None = None):
        self.places = places.astype(np.int64)
        self.apart = np.sqrt(np.stack([squared(self.places, c) for c in self.places]).astype(float))
        self.around = np.argsort(self.apart, axis=1, kind="stable")
        self.moved = np.sqrt(squared(self.places, self.places if earlier is None else earlier).astype(float))

    def assign(self, vectors: np.ndarray, memory: np.ndarray | None) -> np.ndarray:
        """What the vectors remember after this round, ``memory`` being that of the round before."""
        if memory is None:
            memory = np.zeros(len(vectors), MEMORY)
            memory["second"] = min(1, len(self.places) - 1)
            unsure = np.arange(len(vectors))
        else:
            memory = memory.copy()
            own = memory["nearest"]
            others = np.array([np.delete(self.moved, c).max(initial=0.0) for c in range(len(self.places))])
            memory["upper"] += self.moved[own]
            memory["lower"] -= others[own]
            unsure = np.flatnonzero(memory["upper"] + MARGIN >= memory["lower"])
            for c in np.unique(own[unsure]):
                mine = unsure[own[unsure] == c]
                memory["upper"][mine] = np.sqrt(squared(vectors[mine], self.places[c]))
            unsure = unsure[memory["upper"][unsure] + MARGIN >= memory["lower"][unsure]]
        if len(unsure):
            memory[unsure] = self.search(vectors[unsure], memory[unsure])
        return memory

    def search(self, vectors: np.ndarray, memory: np.ndarray) -> np.ndarray:
        """The nearest two centroids of each vector; of equally near ones the smaller number counts as nearer."""
        first, second = memory["nearest"], memory["second"]
        near = np.stack([self.distances(vectors, first), self.distances(vectors, second)])
        start = np.where(near[1] < near[0], second, first)
        found = np.zeros(len(vectors), MEMORY)
        for c in np.unique(start):
            mine = np.flatnonzero(start == c)
            found[mine] = self.scan(vectors[mine], c)
        return found

    def distances(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        apart = vectors - self.places[numbers]
        return np.einsum("ij,ij->i", apart, apart)

    def scan(self, vectors: np.ndarray, start: int) -> np.ndarray:
        count = len(vectors)
        from_start = squared(vectors, self.places[start])
        best, second = from_start.copy(), np.full(count, FAR)
        nearest, next_nearest = np.full(count, start), np.full(count, start)
        inside = np.arange(count)
        for c in self.around[start][self.around[start] != start]:
            reach = np.sqrt(from_start[inside]) + np.sqrt(second[inside].astype(float)) + MARGIN
            inside = inside[self.apart[start, c] <= reach]
            if not len(inside):
                break
            new = squared(vectors[inside], self.places[c])
            closer = (new < best[inside]) | (new == best[inside]) & (c < nearest[inside])
            at = inside[closer]
            second[at], next_nearest[at] = best[at], nearest[at]
            best[at], nearest[at] = new[closer], c
            between = ~closer & (new < second[inside])
            at = inside[between]
            second[at], next_nearest[at] = new[between], c
        found = np.zeros(count, MEMORY)
        found["nearest"], found["second"], found["upper"] = nearest, next_nearest, np.sqrt(best)
        found["lower"] = np.where(second == FAR, np.inf, np.sqrt(second.astype(float)))
        return found


def tally(vectors: np.ndarray, nearest: np.ndarray, count: int) -> np.ndarray:
    """Per centroid: its vectors, and the sum of each of their components."""
    totals = np.zeros((count, vectors.shape[1] + 1), np.int64)
    for c in np.unique(nearest):
        mine = vectors[nearest == c]
        totals[c, 0], totals[c, 1:] = len(mine), mine.sum(axis=0)
    return totals


def blocks_of(points: DataFrame, width: int) -> DataFrame:
    """``vec_id`` and ``point`` packed into rows of ``BLOCK`` vectors."""
    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary())])

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            vectors = batch["point"].flatten().to_numpy(zero_copy_only=False).astype("<i4").reshape(-1, width)
            starts = range(0, len(vectors), BLOCK)
            yield pa.RecordBatch.from_arrays([
                pa.array(range(number, number + len(starts)), pa.int64()),
                pa.array([batch["vec_id"][i:i + BLOCK].to_pylist() for i in starts], schema.field("ids").type),
                pa.array([vectors[i:i + BLOCK].tobytes() for i in starts], pa.binary()),
            ], schema=schema)
            number += len(starts)

    return points.select("vec_id", "point").mapInArrow(packed, "block bigint, ids array<bigint>, vectors binary")


def read_block_batch(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray | None, list[int]]:
    """The vectors of a batch of blocks, what they remember, and the first vector of each block."""
    data = batch["vectors"].to_pylist()
    vectors = np.frombuffer(b"".join(data), "<i4").reshape(-1, width).astype(np.int64)
    memory = None if batch["memory"].null_count else np.frombuffer(b"".join(batch["memory"].to_pylist()), MEMORY)
    return vectors, memory, [0, *np.cumsum([len(d) // (4 * width) for d in data]).tolist()]


def round_of(blocks: DataFrame, centroids: Centroids) -> DataFrame:
    """Assigns all vectors; returns each block's memory, and sums per centroid in one row of each batch."""
    width, count = centroids.places.shape[1], len(centroids.places)
    schema = pa.schema([("block", pa.int64()), ("memory", pa.binary()), ("sums", pa.list_(pa.int64()))])

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, memory, starts = read_block_batch(batch, width)
            memory = centroids.assign(vectors, memory)
            sums = tally(vectors, memory["nearest"], count).ravel().tolist()
            yield pa.RecordBatch.from_arrays([
                batch["block"],
                pa.array([memory[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary()),
                pa.array([sums] + [None] * (batch.num_rows - 1), schema.field("sums").type),
            ], schema=schema)

    return blocks.select("block", "vectors", "memory").mapInArrow(assigned, "block bigint, memory binary, sums array<bigint>")


def added_up(memory: DataFrame, tasks: int = 64) -> np.ndarray:
    """The sums of all batches together; the driver gets those of ``tasks`` tasks."""

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.array(row.as_py(), np.int64) for batch in batches for row in batch["sums"])
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64()))], ["sums"])

    parts = memory.where("sums is not null").select("sums").coalesce(tasks).mapInArrow(added, "sums array<bigint>")
    return np.sum([r.sums for r in parts.collect()], axis=0, dtype=np.int64)


def final_assignment(blocks: DataFrame, centroids: Centroids) -> DataFrame:
    """Per vector: its centroid and the squared distance to it."""
    width = centroids.places.shape[1]
    schema = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, memory, _ = read_block_batch(batch, width)
                nearest = centroids.assign(vectors, memory)["nearest"]
                yield pa.RecordBatch.from_arrays([
                    batch["ids"].flatten(), pa.array(nearest, pa.int32()),
                    pa.array(centroids.distances(vectors, nearest), pa.int64())], schema=schema)

    return blocks.mapInArrow(assigned, "vec_id bigint, cluster int, distance bigint")


def cluster(spark: SparkSession, points: DataFrame, first: np.ndarray, rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """K-means from the centroids ``first`` (a row each) in ``rounds`` rounds.

    ``points`` has ``vec_id`` and ``point``, an array of as many integers as a centroid has,
    each under ``LARGEST`` in size and none null. Each round assigns every vector to the
    nearest centroid (squared Euclidean distance; the smaller number at a tie) and replaces
    each centroid by the mean of its vectors, rounded down; one without vectors stays. Returns
    a row per row of ``points`` with ``vec_id``, ``cluster`` and the squared ``distance`` under the
    final centroids, and those centroids. Null and repeated ids are kept as they are.

    The vectors are written once, in buckets. A round writes only what they remember, 24
    bytes each, in the same buckets, so joining the two shuffles nothing, and a lost task is
    repeated from files. The driver sees sums per centroid.
    """
    tables = W.new_warehouse(spark, "clusters")
    W.create_database(spark, tables)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.bucketBy(buckets, "block").sortBy("block").saveAsTable(tables.table(name))
        return spark.table(tables.table(name))

    vectors = keep(blocks_of(points, first.shape[1]).repartition(buckets, "block"), "vectors")
    places, earlier = first.astype(np.int64), None
    blocks = vectors.withColumn("memory", F.lit(None).cast("binary"))
    for number in range(rounds):
        memory = keep(round_of(blocks, Centroids(places, earlier)), f"memory_{number}")
        totals = added_up(memory).reshape(len(places), -1)
        earlier, filled = places, totals[:, 0] > 0
        places = places.copy()
        places[filled] = totals[filled, 1:] // totals[filled, :1]
        if number:
            spark.sql(f"DROP TABLE {tables.table(f'memory_{number - 1}')}")
        blocks = vectors.join(memory.select("block", "memory"), "block")
    return materialise(final_assignment(blocks, Centroids(places, earlier))), places


def whole_points(vectors: DataFrame, width: int = 64, scale: int = 1024) -> DataFrame:
    """``embedding`` as the integers ``floor(scale * x)`` in ``point``.

    Leaves out vectors that are null, have another width than ``width``, or hold components
    that are null, not finite or too large to square (``LARGEST``).
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    exact = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where((F.size("embedding") == width) & usable).select("vec_id", exact.alias("point"))


def drawn(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The points of ``count`` vectors drawn by a hash of ``seed`` and ``vec_id``, in the order of the hash."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(order.asc_nulls_last(), "point").limit(count).collect()
    return np.array([r.point for r in rows], np.int64)
