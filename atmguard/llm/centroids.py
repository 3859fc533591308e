"""Clustering of vectors by exact integer arithmetic on bit planes.

A component is kept as a whole number. The n-th bits of all 64 components of a vector make one 64-bit word, its
n-th plane. The dot product of two vectors is the number of bits that two planes share, weighted by the planes'
places and summed over all pairs of planes. So distances are exact, and the packed vectors are all that the
rounds read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmguard.session import run_folder

COMPONENTS = 64
# Squared distances between vectors of larger components might not fit 64 bits.
LARGEST = 1 << 27
VECTORS_AT_ONCE = 4_096
_BITS = np.arange(COMPONENTS, dtype=np.uint64)


def plane_weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts for; the last plane holds the signs."""
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def pack(vectors: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of whole-number vectors (n, 64) as (n, planes) 64-bit words."""
    places = np.arange(planes, dtype=np.int64)[:, None]
    return np.bitwise_or.reduce((vectors[:, None, :] >> places & 1).astype(np.uint64) << _BITS, axis=2)


def unpack(packed: np.ndarray) -> np.ndarray:
    """The vectors that were packed."""
    bits = (packed[:, :, None] >> _BITS & np.uint64(1)).astype(np.int64)
    return np.einsum("npc,p->nc", bits, plane_weights(packed.shape[1]))


def dot_products(packed: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Dot products of each packed vector (n, planes) with each packed centroid (k, planes)."""
    weights = plane_weights(packed.shape[1])
    found = np.zeros((len(centroids), len(packed)), np.int64)
    for one, own in zip(np.ascontiguousarray(packed.T), weights, strict=True):
        for k, centroid in enumerate(centroids):
            for other, weight in zip(centroid, weights, strict=True):
                if other:
                    found[k] += own * weight * np.bitwise_count(one & other)
    return found.T


def nearest(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (k, 64) of each packed vector, the smaller of equally near ones, and the
    squared distance to it."""
    dots = dot_products(packed, pack(centroids, packed.shape[1]))
    own = (unpack(packed) ** 2).sum(axis=1)
    distances = own[:, None] - 2 * dots + (centroids**2).sum(axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(packed)), cluster]


def _map_packed(function: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies ``function`` to a few thousand rows at a time and their packed vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), VECTORS_AT_ONCE):
                some = batch.slice(at, VECTORS_AT_ONCE)
                yield function(some, np.frombuffer(b"".join(some.column("planes").to_pylist()), "<u8").reshape(len(some), -1))

    return run


def _whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``whole``, the components times ``scale``, rounded down."""
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST / scale, F.lit(False)))
    usable = vectors.filter((F.size("embedding") == COMPONENTS) & fits)
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("whole"))


def _write_packed(vectors: DataFrame, path: str) -> None:
    """Writes ``vec_id`` and ``planes``. There are as many planes as the largest component needs."""
    least, most = vectors.agg(F.min(F.array_min("whole")), F.max(F.array_max("whole"))).first()
    planes = 1 + max((~least if least < 0 else least).bit_length(), most.bit_length()) if most is not None else 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), VECTORS_AT_ONCE):
                some = batch.slice(at, VECTORS_AT_ONCE)
                words = pack(some.column("whole").flatten().to_numpy().reshape(-1, COMPONENTS), planes).astype("<u8")
                yield pa.RecordBatch.from_arrays([some.column("vec_id"), pa.array([w.tobytes() for w in words], pa.binary())], ["vec_id", "planes"])

    vectors.mapInArrow(packed, "vec_id long, planes binary").write.parquet(path)


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after a round: each is the mean of the vectors nearest to it, rounded down. One without
    vectors stays."""

    def sums(some: pa.RecordBatch, planes: np.ndarray) -> pa.RecordBatch:
        cluster = nearest(planes, centroids)[0]
        order = cluster.argsort(kind="stable")
        found, begins, counts = np.unique(cluster[order], return_index=True, return_counts=True)
        total = np.add.reduceat(unpack(planes)[order], begins)
        component = np.tile(np.arange(COMPONENTS), len(found))
        columns = [np.repeat(found, COMPONENTS), component, total.ravel(), np.repeat(counts, COMPONENTS)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "component", "total", "n"])

    parts = packed.select("planes").mapInArrow(_map_packed(sums), "cluster long, component long, total long, n long")
    totals = parts.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in totals.collect():  # 64 for each centroid
        moved[row.cluster, row.component] = int(row.total) // row.n
    return moved


def _digest(centroid: np.ndarray) -> str:
    return sha256(",".join(map(str, centroid)).encode()).hexdigest()


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, scale: int = 256) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` (distances summed over
    the cluster and over all) and ``centroid_sha256`` of the ``vectors`` (``vec_id, embedding``).

    Components are multiplied by ``scale`` and rounded down. The first centroids are the vectors whose
    ``seed:vec_id`` has the smallest SHA-256. Vectors without exactly 64 components, with one that is null or
    not finite, or with one over 2**27 after scaling, are left out. Equal vectors get one cluster; a table
    without usable vectors gives no rows.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "centroids")
    _write_packed(_whole_numbers(vectors, scale), f"{folder}/packed")
    packed = spark.read.parquet(f"{folder}/packed")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.select("planes", drawn.alias("drawn")).orderBy("drawn", "planes").limit(clusters).collect()
    centroids = unpack(np.array([np.frombuffer(row.planes, "<u8") for row in first])) if first else None
    for _ in range(rounds if first else 0):
        centroids = _moved(packed, centroids)

    def assign(some: pa.RecordBatch, planes: np.ndarray) -> pa.RecordBatch:
        cluster, distance = nearest(planes, centroids)
        return pa.RecordBatch.from_arrays([some.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    packed.mapInArrow(_map_packed(assign), "vec_id long, cluster int, distance long").write.parquet(f"{folder}/assigned")
    return _with_inertia(spark, spark.read.parquet(f"{folder}/assigned"), centroids)


def _with_inertia(spark: SparkSession, assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    by_cluster = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(k, total, sum(by_cluster.values()), _digest(centroids[k])) for k, total in by_cluster.items()]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
