"""K-means over integer vectors by lookup tables.

Components are scaled to integers, so a block of vectors holds few different values per
dimension.  Vectors are stored as positions in the sorted list of values that occur in
their block.  Each round tabulates the squared difference of every occurring value to every
centroid; a vector's distances are then sums of table entries.  All sums are exact, so the
result doesn't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.operators.components import checkpointed

BLOCK_ROWS = 8192
MOST = 1 << 27  # scaled components stay below this, so that squared distances fit 64 bits
BLOCKS = "ids array<long>, starts binary, values binary, places binary"


def _scaled(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Whole vectors of ``size`` components as integers floor(scale * x)."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) * scale < MOST, F.lit(False)))
    return vectors.where((F.size("embedding") == size) & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"))


def _encode(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(first, BLOCK_ROWS)
                rows = batch.column("vector").flatten().to_numpy().reshape(-1, size)
                starts, values, places = [0], [], np.empty(rows.T.shape, np.uint32)
                for d in range(size):
                    found, places[d] = np.unique(rows[:, d], return_inverse=True)
                    places[d] += starts[-1]
                    starts.append(starts[-1] + len(found))
                    values.append(found)
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (np.array(starts), np.concatenate(values), places))],
                    ["ids", "starts", "values", "places"])
    return run


class _Block:
    """A block of vectors and the values that occur in it."""

    def __init__(self, row: dict):
        self.ids = row["ids"]
        self.starts, self.values = np.frombuffer(row["starts"], np.int64), np.frombuffer(row["values"], np.int64)
        self.places = np.frombuffer(row["places"], np.uint32).reshape(len(self.starts) - 1, -1)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
        dimension = np.repeat(np.arange(len(self.places)), np.diff(self.starts))
        table = (self.values[:, None] - centroids.T[dimension]) ** 2
        distances = np.zeros((len(self.ids), len(centroids)), np.int64)
        for places in self.places:
            distances += table[places]
        cluster = distances.argmin(axis=1)
        return cluster, distances[np.arange(len(cluster)), cluster]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield _Block(batch.slice(i, 1).to_pylist()[0])


def _sums(centroids: np.ndarray):
    """Per cluster and dimension the sum of the components and the number of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for block in _blocks(batches):
            cluster, _ = block.nearest(centroids)
            members += np.bincount(cluster, minlength=len(centroids))
            vectors = block.values[block.places]
            for c in np.unique(cluster):
                sums[c] += vectors[:, cluster == c].sum(axis=1)
        k, size = centroids.shape
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (np.repeat(np.arange(k, dtype=np.int32), size), np.tile(np.arange(size, dtype=np.int32), k), sums.ravel(), np.repeat(members, size))],
            ["cluster", "dimension", "total", "members"])
    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            cluster, distance = block.nearest(centroids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.ids, pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assigns vectors to the nearest of ``k`` centroids after ``rounds`` rounds of k-means.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers); other columns are
    ignored.  Components are compared as integers floor(``scale`` * x).  The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.  A round moves each centroid to the
    componentwise floor of its vectors' mean; one without vectors stays.

    Returns per vector ``vec_id``, ``cluster`` (from 0), ``distance`` (squared, in integers) and
    ``centroid`` (the cluster's final centroid).  Vectors that are null, don't have ``size`` components or hold
    null, non-finite or huge ones (2^27 / ``scale`` or more) are left out.  Equally near centroids: the smaller
    number.  Repeated rows count each; with fewer than ``k`` vectors each one is a centroid, and an empty table
    gives no rows.  A null vec_id hashes like an empty one.
    """
    spark = vectors.sparkSession
    scaled = _scaled(vectors, size, scale)
    blocks = checkpointed(scaled.mapInArrow(_encode(size), BLOCKS))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = scaled.orderBy(order, "vector").limit(k).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(centroids), "cluster int, dimension int, total long, members long")
        moved = centroids.copy()
        # k * size rows, however many vectors there are.
        for row in sums.groupBy("cluster", "dimension").agg(
                F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members")).collect():
            if row["members"]:
                moved[row["cluster"], row["dimension"]] = int(row["total"]) // row["members"]
        centroids = moved
    final = spark.createDataFrame([(c, row.tolist()) for c, row in enumerate(centroids)], "cluster int, centroid array<long>")
    assigned = blocks.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long")
    return assigned.join(F.broadcast(final), "cluster").select("vec_id", "cluster", "distance", "centroid")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table in 16 clusters, with each cluster's and the whole inertia (sum of
    squared distances) and a checksum of the centroid."""
    assigned = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    clusters = assigned.groupBy("cluster").agg(
        F.sum("distance").alias("cluster_inertia"),
        F.sha2(F.array_join(F.any_value("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    clusters = clusters.agg(F.sum("cluster_inertia").alias("inertia"), F.collect_list(F.struct("*")).alias("clusters")).select(
        "inertia", F.inline("clusters"))
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
