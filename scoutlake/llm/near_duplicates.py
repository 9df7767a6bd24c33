"""Near-duplicate documents by word shingles.

1. Each text becomes its set of shingles, a SuperMinHash signature and one key
   per band of the signature.  Texts with equal sets form one class at once, so
   thousands of exact copies cost one row from here on.
2. Classes that share a band key are tied to the smallest class under that key;
   the groups of tied classes hold every candidate pair.
3. Inside a group, shingle sets are compared exactly.  In large groups sets are
   dealt by size, as sets of very different size can't be similar, and cut into
   blocks compared two by two in separate tasks.
4. Confirmed links are joined into components (union-find in each block, then
   over all blocks).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.operators.components import checkpointed, common_keys, components, with_least
from scoutlake.llm.superminhash import bands, signatures
from scoutlake.llm.words import WordHashes, shingles, slices, text_bytes

SLOTS, BAND_ROWS = 252, 6
BLOCK_SHINGLES, BLOCK_SETS = 1_500_000, 1500


def _key(elements: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(elements.tobytes()) - (1 << 63)


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for i, j in slices(texts):
                sets = [shingles(hashes.of(text), size) for text in texts[i:j]]
                sizes = np.array([len(x) for x in sets])
                keys = bands(signatures(np.concatenate(sets), sizes, SLOTS), BAND_ROWS).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(i, j - i), batch.column("text_key").slice(i, j - i), pa.array(sizes),
                    pa.array([_key(x) if len(x) else None for x in sets], pa.int64()),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1], keys.ravel()),
                ], ["doc_id", "text_key", "n_shingles", "class", "bands"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts, wanted = text_bytes(batch.column("text")), batch.column("class").to_pylist()
            for i, j in slices(texts):
                sets = [shingles(hashes.of(text), size) for text in texts[i:j]]
                keep = [k for k, x in enumerate(sets) if len(x) and _key(x) == wanted[i + k]]
                yield pa.RecordBatch.from_arrays([
                    batch.column("class").slice(i, j - i).take(pa.array(keep, pa.int64())),
                    pa.array([sets[k].tobytes() for k in keep], pa.binary()),
                ], ["class", "elements"])
    return run


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among sets (or between two lists of sets,
    the right ones numbered after the left ones) whose Jaccard similarity is at
    least ``percent`` hundredths.  Counts common elements through the list of
    sets that hold each element; memory stays in proportion to one set's lists."""
    sets = left + (right or [])
    sizes = np.array([len(x) for x in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(elements, kind="stable")
    holders = owner[order]
    first = np.concatenate(([True], elements[order][1:] != elements[order][:-1]))
    begin = np.flatnonzero(first)
    length = np.diff(np.append(begin, len(order)))
    posting = np.empty(len(order), np.int64)
    posting[order] = np.cumsum(first) - 1
    ends = np.cumsum(sizes)
    root = np.arange(len(sets))
    forest = []
    for i in range(len(left)):
        others = np.arange(i + 1 if right is None else len(left), len(sets))
        others = others[(root[others] != root[i]) & (100 * np.minimum(sizes[i], sizes[others])
                                                     >= percent * np.maximum(sizes[i], sizes[others]))]
        if not len(others):
            continue
        mine = posting[ends[i] - sizes[i]:ends[i]]
        mine = mine[length[mine] > 1]
        run = length[mine]
        at = np.repeat(begin[mine] - np.cumsum(run) + run, run) + np.arange(run.sum())
        common = np.bincount(holders[at], minlength=len(sets))[others]
        for k in others[100 * common >= percent * (sizes[i] + sizes[others] - common)]:
            if root[k] != root[i]:
                forest.append((i, int(k)))
                root[root == root[k]] = root[i]
    return forest


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, side = table["class"].to_numpy(), table["side"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["elements"].to_pylist()]
        order = np.argsort(side, kind="stable")
        left = [sets[k] for k in order if side[k] == 0]
        right = [sets[k] for k in order if side[k] == 1]
        alone = table["i"][0].as_py() == table["j"][0].as_py()
        found = np.array(similar_pairs(left, None if alone else right, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[order][found[:, 0]], "b": ids[order][found[:, 1]]})
    return run


def confirmed_links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the similar classes of each group; ``groups`` has
    ``class``, ``group`` and ``n`` (set size), ``sets`` has ``class`` and ``elements``.
    Blocks are dealt before the sets are joined, so each set is sent to its blocks
    only, and a group that fits in one block isn't split by size."""
    step = float(np.log(100 / percent)) if percent < 100 else 1.0
    small = groups.groupBy("group").agg(
        ((F.sum("n") <= BLOCK_SHINGLES) & (F.count("*") <= BLOCK_SETS)).alias("small"))
    placed = groups.select("class", "group", "n").join(small, "group").withColumn(
        "size_class", F.when(F.col("small"), F.lit(0)).otherwise(F.floor(F.log(F.col("n").cast("double")) / step)))
    parts = placed.groupBy("group", "size_class").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).alias("parts"))
    after = parts.select("group", (F.col("size_class") - 1).alias("size_class"), F.col("parts").alias("parts_after"))
    before = parts.select("group", (F.col("size_class") + 1).alias("size_class"), F.col("parts").alias("parts_before"))
    parts = (parts.join(after, ["group", "size_class"], "left").join(before, ["group", "size_class"], "left")
             .na.fill(0, ["parts_after", "parts_before"]))
    own = F.pmod(F.xxhash64("class"), F.col("parts"))
    block = lambda c, part: F.concat_ws(".", F.col("size_class") + c, part)
    # Each set meets the later blocks of its size class and all blocks of the next one.
    numbers = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).otherwise(
        F.array().cast("array<bigint>"))
    mine = F.col("own")
    meets = F.concat(
        F.transform(numbers("parts"), lambda p: F.struct(
            block(0, F.least(p, mine)).alias("i"), block(0, F.greatest(p, mine)).alias("j"),
            (mine > p).cast("int").alias("side"))),
        F.transform(numbers("parts_after"), lambda p: F.struct(
            block(0, mine).alias("i"), block(1, p).alias("j"), F.lit(0).alias("side"))),
        F.transform(numbers("parts_before"), lambda p: F.struct(
            block(-1, p).alias("i"), block(0, mine).alias("j"), F.lit(1).alias("side"))))
    dealt = (placed.join(parts, ["group", "size_class"]).withColumn("own", own)
             .select("class", "group", F.explode(meets).alias("m"))
             .select("class", "group", "m.*").join(sets, "class"))
    return dealt.groupBy("group", "i", "j").applyInArrow(_compare(percent), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of at
    least ``percent`` hundredths, directly or through others.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id of its group), ``kept`` (it is that document) and ``text_key`` (hash
    of the text, to tell rows with one doc_id apart).

    Words are split at ASCII white space with A-Z lower-cased.  Texts that are
    null or have no words have no shingles and are linked with nothing.  Repeated
    rows are copies of each other; where they share the smallest doc_id, all
    of them are ``kept``.  A null doc_id is never a group's smallest unless the
    group has no other; such rows are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = checkpointed(docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        _sign(words), "doc_id long, text_key long, n_shingles long, class long, bands array<bigint>"))
    known = signed.where("class is not null")
    classes = known.groupBy("class").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"))
    one_each = known.select("class", "bands").dropDuplicates(["class"])
    keyed = one_each.select("class", F.explode("bands").alias("band"))
    tied = with_least(keyed, "band", "class", common_keys(keyed, "band")[1]).select("least", "class").where("class <> least")
    groups = checkpointed(components(tied).join(classes.withColumnRenamed("class", "node"), "node")
                          .select(F.col("node").alias("class"), F.col("component").alias("group"), "n", "first_id"))
    texts = docs.join(groups.select("class", F.col("first_id").alias("id")), F.col("doc_id").eqNullSafe(F.col("id")))
    sets = texts.select("class", "text").mapInArrow(_sets(words), "class long, elements binary")
    joined = components(confirmed_links(groups, sets.dropDuplicates(["class"]), percent)).withColumnRenamed("node", "class")
    placed = classes.join(joined, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(smallest, "component").select("class", "component_id")
    return signed.drop("bands").join(placed, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.col("component_id").isNull()).alias("kept"),
        "text_key")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4)
