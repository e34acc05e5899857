"""Exact clustering of embeddings around centroids, with zone maps instead of full comparison.

Vectors become whole numbers, so sums, centroids and ties come out the same
on every cluster. They are sorted along a Hilbert curve, which keeps near
vectors near each other, and cut into blocks that carry the smallest and
largest value of every component. From this box alone a block knows which
centroids can be nearest to any of its vectors; only those are compared.

The tighter the groups in the data, the fewer centroids are left. Vectors
without any grouping leave all of them, and the result is the same.

Blocks are written once. Each round reads them, and sends the driver one sum
per centroid and component, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import stored
from quarry.sources.tables import read_table

BLOCK_ROWS = 256
# Larger components could make a squared distance exceed 64 bits.
LARGEST = 1 << 27


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of cell numbers below ``2**bits``, as big-endian bytes.

    Undoes the rotations of the curve from the coarsest bit to the finest, then
    turns the Gray code into the place (Skilling, 2004).
    """
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(x)):
            swap = np.where(x[axis] >> level & 1, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(x[axis] >> level & 1, low, swap)
            x[axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips
    digits = x.T[:, None, :] >> np.arange(bits - 1, -1, -1)[:, None] & 1
    return np.packbits(digits.reshape(len(cells), -1).astype(np.uint8), axis=1)


def _candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector between ``low`` and ``high``.

    How much farther one centroid is than another is linear in the vector, so
    its smallest value over the box is exact.
    """
    leader = centroids[np.square(2 * centroids - low - high).sum(axis=1).argmin()]
    slope = 2 * (centroids - leader)
    closest = np.where(slope > 0, slope * high, slope * low).sum(axis=1)
    return np.flatnonzero(closest >= np.square(centroids).sum(axis=1) - np.square(leader).sum())


def _nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; the smaller number wins ties."""
    cluster = np.zeros(len(vectors), np.int32)
    distance = np.full(len(vectors), np.iinfo(np.int64).max)
    for k in _candidates(low, high, centroids):
        apart = vectors - centroids[k]
        to_k = np.einsum("ij,ij->i", apart, apart)
        nearer = to_k < distance
        cluster[nearer], distance[nearer] = k, to_k[nearer]
    return cluster, distance


def _blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of neighbouring vectors: their ids, components, and the box around them."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.frombuffer(b"".join(batch.column("vector").to_pylist()), "<i4").reshape(batch.num_rows, -1)
                spread = np.maximum(np.sqrt(np.square(values.astype(float)).mean(axis=1, keepdims=True)), 1)
                places = hilbert_places(np.clip(np.floor(values / spread) + 2, 0, 3), bits=2)
                column = pa.array([p.tobytes() for p in places], pa.binary())
                yield pa.record_batch([batch.column("vec_id"), batch.column("vector"), column], ["vec_id", "vector", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(lo, BLOCK_ROWS)
                data = b"".join(part.column("vector").to_pylist())
                values = np.frombuffer(data, "<i4").reshape(part.num_rows, -1)
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("vec_id"))
                box = [pa.array([v.tobytes()], pa.binary()) for v in (values.min(axis=0), values.max(axis=0))]
                yield pa.record_batch([ids, pa.array([data], pa.binary()), *box], ["ids", "vectors", "low", "high"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    placed = vectors.mapInArrow(place, f"vec_id {kind}, vector binary, place binary")
    # The id also orders vectors of one place, so equal ones in any number spread over tasks.
    return (
        placed.orderBy("place", "vec_id")
        .select("vec_id", "vector")
        .mapInArrow(pack, f"ids array<{kind}>, vectors binary, low binary, high binary")
    )


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for ids, *packed in zip(*batch.columns):
            vectors, low, high = (np.frombuffer(p.as_py(), "<i4").astype(np.int64) for p in packed)
            vectors = vectors.reshape(-1, len(low))
            yield ids.values, vectors, *_nearest(vectors, low, high, centroids)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; one without vectors stays."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids):
            for k in np.unique(cluster):
                mine = vectors[cluster == k]
                sums[k] += [*mine.sum(axis=0), len(mine)]
        place = np.arange(sums.size)
        yield pa.record_batch([pa.array(place), pa.array(sums.ravel())], ["place", "amount"])

    amounts = blocks.mapInArrow(total, "place long, amount long").groupBy("place")
    out = centroids.copy()
    width = centroids.shape[1] + 1
    sums = {r.place: int(r.amount) for r in amounts.agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("amount")).collect()}
    for k in range(len(centroids)):
        *parts, count = (sums.get(k * width + i, 0) for i in range(width))
        if count:
            out[k] = [part // count for part in parts]
    return out


def centroid_clusters(
    vectors: DataFrame, dimensions: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1
) -> DataFrame:
    """The nearest of ``clusters`` centroids for every vector, after some rounds of moving them.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. A
    component x counts as floor(scale * x). Vectors that are null or of another
    length, or hold a null, an infinity, NaN or a value beyond 2**27 after
    scaling, have no cluster and are left out. The first centroids are the
    vectors whose ids have the smallest SHA-256 hashes after ``seed`` and a
    colon, so they don't depend on the order of rows. With fewer vectors than
    ``clusters`` there are fewer centroids.

    Returns one row per vector left, repeated rows and null ids included:
    ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256``, a checksum of the cluster's centroid.
    """
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST)
    )

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)
            values = np.floor(values.reshape(-1, dimensions) * scale).astype("<i4")
            packed = pa.array([v.tobytes() for v in values], pa.binary())
            yield pa.record_batch([batch.column("vec_id"), packed], ["vec_id", "vector"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    kept = vectors.select("vec_id", "embedding").where(F.coalesce(usable, F.lit(False)))
    kept = kept.mapInArrow(whole, f"vec_id {kind}, vector binary")
    blocks = stored(_blocks(kept), "vector-blocks")

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(key, "vector").limit(clusters).collect()
    centroids = np.array([np.frombuffer(r.vector, "<i4") for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids):
            yield pa.record_batch([ids, pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(blocks.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    codes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(k, sums.get(k, 0), sum(sums.values()), code) for k, code in enumerate(codes)]
    about = vectors.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def centroid_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen clusters of the embeddings table after three rounds."""
    return centroid_clusters(read_table(spark, root, "embeddings"))
