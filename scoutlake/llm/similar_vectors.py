"""Near-duplicate embeddings by an exact subspace join.

Vectors of unit length with a cosine of at least c lie within a squared distance of 2 - 2c.
The vectors are rotated to their principal axes and the axes cut into blocks, each with
a share of that distance in proportion to its variance.  Two similar vectors must keep to
the share in one block at least.  So each block is joined by itself: vectors are dealt
by the block's first coordinate to cells as wide as the allowed distance, and only meet
their own and the next cell.  Pairs that keep to a block's share are verified by their cosine.

Pairs stay where they are found.  A task returns a link count for each vector and just enough
links to connect what belongs together, and a pair counts in the first block it keeps to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.operators.components import checkpointed, components

BLOCKS = 4
PART_ROWS, TILE = 32_768, 1024
SLACK = 1e-4
UNITS = "vec_id long, class long, length int, unit binary"


def unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Vectors scaled to length one in double precision; None for null and zero vectors
    and those with null or non-finite components."""
    out = []
    for values in column.to_pylist():
        vector = np.array([np.nan if v is None else v for v in values or []], np.float64)
        largest = np.abs(vector).max(initial=0)
        if not np.isfinite(largest) or largest == 0:
            out.append(None)
            continue
        vector = vector / largest  # else squares of large components overflow
        out.append(vector / np.sqrt((vector ** 2).sum()) + 0.0)
    return out


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = unit_vectors(batch.column("embedding"))
        yield pa.RecordBatch.from_arrays([
            batch.column("vec_id"),
            pa.array([None if u is None else xxhash.xxh3_64_intdigest(u.tobytes()) - (1 << 63) for u in units], pa.int64()),
            pa.array([None if u is None else len(u) for u in units], pa.int32()),
            pa.array([None if u is None else u.tobytes() for u in units], pa.binary())], ["vec_id", "class", "length", "unit"])


def _matrix(batch: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    """Unit vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(batch.column("unit")), width))
    for i, unit in enumerate(batch.column("unit").to_pylist()):
        out[i, :len(unit) // 8] = np.frombuffer(unit)
    return out


def _products(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.hstack((_matrix(batch, width), np.ones((batch.num_rows, 1))))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])
    return run


class Axes:
    """Principal axes in blocks, each with its share of the squared distance."""

    def __init__(self, products: np.ndarray, distance: float):
        n = max(products[-1, -1], 1)
        mean = products[-1, :-1] / n
        variance, axes = np.linalg.eigh(products[:-1, :-1] / n - np.outer(mean, mean))
        self.rotation = axes[:, ::-1]
        self.blocks = [b for b in np.array_split(np.arange(len(mean)), BLOCKS) if len(b)]
        spread = np.array([max(variance[::-1][b].sum(), 1e-9) for b in self.blocks])
        self.shares = distance * spread / spread.sum()

    def cells(self, units: np.ndarray) -> np.ndarray:
        """Per vector its cell in each block."""
        first = units @ self.rotation[:, [b[0] for b in self.blocks]]
        return np.floor(first / np.sqrt(self.shares * (1 + SLACK))).astype(np.int64)


def _cells(axes: Axes, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = axes.cells(_matrix(batch, width))
            n, blocks = cells.shape
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column("length").to_numpy(), blocks)), pa.array(np.tile(np.arange(blocks), n)),
                pa.array(cells.ravel())], ["length", "block", "cell"])
    return run


def _deal(axes: Axes, width: int, parts: dict[tuple[int, int, int], int]):
    """Sends each vector to all parts of its cell and of the next one that it meets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, meeting = [], []
            lengths, classes = batch.column("length").to_pylist(), batch.column("class").to_pylist()
            for i, cells in enumerate(axes.cells(_matrix(batch, width)).tolist()):
                for block, cell in enumerate(cells):
                    own = classes[i] % parts[lengths[i], block, cell]
                    here = f"{lengths[i]}/{block}/"
                    meets = [(f"{here}{cell}.{min(p, own)}/{cell}.{max(p, own)}", int(own > p))
                             for p in range(parts[lengths[i], block, cell])]
                    meets += [(f"{here}{cell}.{own}/{cell + 1}.{p}", 0) for p in range(parts.get((lengths[i], block, cell + 1), 0))]
                    meets += [(f"{here}{cell - 1}.{p}/{cell}.{own}", 1) for p in range(parts.get((lengths[i], block, cell - 1), 0))]
                    rows += [i] * len(meets)
                    meeting += [(name, side, block) for name, side in meets]
            names, sides, blocks = zip(*meeting) if meeting else ((), (), ())
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array(names, pa.string()), pa.array(sides, pa.int32()), pa.array(blocks, pa.int32()),
                *(batch.column(c).take(at) for c in ("class", "copies", "unit"))],
                ["meeting", "side", "block", "class", "copies", "unit"])
    return run


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * (a @ b.T)


def _meet(axes: Axes, width: int, cosine: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("class", "ascending")])
        block, name = table["block"][0].as_py(), table["meeting"][0].as_py().split("/")
        classes, copies = table["class"].to_numpy(), table["copies"].to_numpy()
        units = _matrix(table, width)
        rotated = units @ axes.rotation
        single = rotated[:, axes.blocks[block]].astype(np.float32)
        norm, one = (single ** 2).sum(axis=1, keepdims=True), np.ones((len(classes), 1), np.float32)
        # The product of a row of each is the squared distance in this block.
        these, those = np.hstack((single, norm, one)), np.hstack((-2 * single, one, norm))
        alone = name[2] == name[3]
        left = len(classes) if alone else int((table["side"].to_numpy() == 0).sum())
        links, root, forest = np.zeros(len(classes), np.int64), np.arange(len(classes)), []
        limits = axes.shares * (1 + SLACK)
        for i in range(0, left, TILE):
            for j in range(i if alone else left, len(classes), TILE):
                close = these[i:min(i + TILE, left)] @ those[j:j + TILE].T <= limits[block] + 1e-5
                if alone and i == j:
                    close = np.triu(close, 1)
                # Only rows and columns with a close pair are compared in full.
                a, b = np.flatnonzero(close.any(axis=1)) + i, np.flatnonzero(close.any(axis=0)) + j
                if not len(a):
                    continue
                found = (units[a] @ units[b].T >= cosine) & (a[:, None] < b)
                for k in range(block + 1):
                    near = _distances(rotated[a][:, axes.blocks[k]], rotated[b][:, axes.blocks[k]]) <= limits[k]
                    found &= near if k == block else ~near
                links[a] += found @ copies[b]
                links[b] += copies[a] @ found
                for x in np.flatnonzero(found.any(axis=1)):
                    partners = b[found[x]]
                    for r in np.unique(root[partners]):
                        if r != root[a[x]]:
                            forest.append((classes[a[x]], classes[partners[root[partners] == r][0]]))
                            root[root == r] = root[a[x]]
        counted = np.flatnonzero(links)
        ends = np.array(forest, np.int64).reshape(-1, 2)
        return pa.table({"a": np.concatenate((classes[counted], ends[:, 0])),
                         "b": pa.array([None] * len(counted) + ends[:, 1].tolist(), pa.int64()),
                         "links": np.concatenate((links[counted], np.zeros(len(ends), np.int64)))})
    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links vectors whose cosine, in double precision, is at least ``cosine``.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers); other columns are
    ignored.  Returns one row per row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest vec_id reachable by links, itself included)
    and ``kept`` (it is that vector).

    Null, empty and zero vectors and those with null or non-finite components link with
    nothing, and vectors of different length never link.  Equal vectors are one node of
    the join, but each counts as a link of the others.  A null vec_id is a component's
    smallest only if it has no other.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    units = checkpointed(vectors.mapInArrow(_units, UNITS))
    nodes = units.where("class is not null").groupBy("class").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("length").alias("length"), F.first("unit").alias("unit"))
    width = max(nodes.agg(F.max("length")).first()[0] or 1, 1)
    products = np.zeros((width + 1) ** 2)
    for row in nodes.select("unit").mapInArrow(_products(width), "place long, value double").groupBy("place").sum("value").collect():
        products[row[0]] = row[1]
    axes = Axes(products.reshape(width + 1, width + 1), 2 - 2 * cosine + 1e-9)
    cells = nodes.select("length", "unit").mapInArrow(_cells(axes, width), "length int, block long, cell long")
    # At most a few dozen cells a block, however many vectors there are.
    parts = {(r["length"], r["block"], r["cell"]): -(-r["count"] // PART_ROWS) for r in cells.groupBy("length", "block", "cell").count().collect()}
    dealt = nodes.select("class", "copies", "length", "unit").mapInArrow(
        _deal(axes, width, parts), "meeting string, side int, block int, class long, copies long, unit binary")
    met = checkpointed(dealt.groupBy("meeting").applyInArrow(_meet(axes, width, cosine), "a long, b long, links long"))
    links = met.where("b is null").groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    joined = components(met.where("b is not null").select("a", "b")).withColumnRenamed("node", "class")
    placed = nodes.select("class", "first_id", "copies").join(links, "class", "left").join(joined, "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(smallest, "component").select(
        "class", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return units.select("vec_id", "class").join(placed, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.col("component_id").isNull()).alias("kept"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table at a cosine of 0.95."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
