"""Benchmark passages in documents, with DataFrame functions only.

A window is a run of 13 words of a benchmark item (a shorter item is one window).
Checking every document position is not needed: whatever window of L words
occurs in a document, it covers one whole block of (L + 1) / 2 words that starts
at a multiple of that length.  So only those blocks are looked up in the
broadcast set of benchmark blocks, and the words around a block that is found
are then compared with the windows themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_ROWS = 2_000_000


def _words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, in their own case."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), BETWEEN_WORDS), "")


def _numbers(first: Column | int, last: Column, step: int = 1) -> Column:
    """first, first + step, ... up to last; empty if last is before first."""
    first = F.lit(first).cast("int") if isinstance(first, int) else first.cast("int")
    return F.when(last >= first, F.sequence(first, last.cast("int"), F.lit(step))).otherwise(F.array().cast("array<int>"))


def _plain(words: Column) -> Column:
    """Words joined by spaces with A-Z lower-cased."""
    return F.translate(F.array_join(words, " "), UPPER, LOWER)


def _block_key(words: Column, length: int) -> Column:
    """Hash that equal blocks share; lower-casing all letters can only add finds."""
    return F.xxhash64(F.lower(F.array_join(words, " ")), F.lit(length))


def _looked_up(df: DataFrame, few: bool) -> DataFrame:
    return F.broadcast(df) if few else df


def _blocks(length: int) -> Column:
    """The aligned blocks of a document for windows of ``length`` words: key,
    the words around (all that a window over the block can reach) and their start."""
    size, words = (length + 1) // 2, F.col("words")
    n = F.size(words)
    reach = length - size

    def block(at: Column) -> Column:
        start = F.greatest(at - reach, F.lit(1))
        return F.struct(
            _block_key(F.slice(words, at, size), length).alias("key"), F.lit(length).alias("length"), start.alias("start"),
            F.slice(words, start, F.least(at + (size - 1 + reach), n) - start + 1).alias("around"))
    return F.transform(_numbers(1, n - (size - 1), size), block)


def _item_blocks(items: DataFrame, length: int) -> DataFrame:
    """Keys of every block, aligned or not, of the items with windows of ``length`` words."""
    size = (length + 1) // 2
    return items.where(F.col("length") == length).select(F.explode(F.transform(
        _numbers(1, F.size("words") - (size - 1)),
        lambda at: _block_key(F.slice("words", at, size), length))).alias("key"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_percent: int = 5) -> DataFrame:
    """Marks the words of each document that lie in benchmark windows.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    other columns are ignored.  Returns one row per document row: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``n_items``
    (items with occurring windows), ``items_sha256`` (of their ids, sorted as
    strings and comma-joined), ``contaminated`` (n_hit > 0 and at least
    ``least_percent`` per cent of the words), ``text_key`` (hash of the text) and
    ``spans`` (the hit runs as first and last word, counted from 1).

    Null and empty texts have no words and no hits.  An item without words
    has no window; an item without id marks words but isn't counted.  Repeated
    document rows each get their row; repeated items count once.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    windows = items.select("item_id", "length", F.explode(F.transform(
        _numbers(1, F.size("words") - F.col("length") + 1),
        lambda i: _plain(F.slice("words", i, F.col("length"))))).alias("passage")).distinct()
    sizes = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}
    few = sum(sizes.values()) <= BROADCAST_ROWS
    words = docs.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_key"),
                        _words(F.col("text")).alias("words"))
    base = words.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    lengths = sorted(sizes) or [window]
    keys = reduce(DataFrame.union, [_item_blocks(items, n) for n in lengths]).distinct()
    blocks = words.select("doc_id", "text_key", F.explode(F.concat(*[_blocks(n) for n in lengths])).alias("block"))
    found = blocks.select("doc_id", "text_key", "block.*").join(_looked_up(keys, few), "key", "left_semi")
    near = found.select("doc_id", "text_key", "length", F.explode(F.transform(
        _numbers(0, F.size("around") - F.col("length")),
        lambda i: F.struct((F.col("start") + i).alias("first"),
                           _plain(F.slice("around", i + 1, F.col("length"))).alias("passage")))).alias("w"))
    near = near.select("doc_id", "text_key", "length", "w.*")
    hits = near.join(_looked_up(windows, few), ["length", "passage"])
    per_doc = hits.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("first", (F.col("first") + F.col("length") - 1).alias("last")))).alias("runs"),
        F.array_sort(F.collect_set("item_id")).alias("items"))
    # Runs in order of their start; each next one extends the last span or opens one.
    empty = F.array().cast("array<struct<first:int,last:int>>")
    spans = F.aggregate("runs", empty, lambda acc, run: F.when(
        (F.size(acc) > 0) & (F.try_element_at(acc, F.lit(-1))["last"] >= run["first"] - 1),
        F.concat(F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))), F.array(F.struct(
            F.try_element_at(acc, F.lit(-1))["first"].alias("first"),
            F.greatest(F.try_element_at(acc, F.lit(-1))["last"], run["last"]).alias("last")))),
    ).otherwise(F.concat(acc, F.array(F.struct(run["first"].alias("first"), run["last"].alias("last"))))))
    per_doc = per_doc.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "items", spans.alias("spans"))
    joined = base.join(per_doc, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    n_hit = F.aggregate(F.coalesce("spans", empty), F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    joined = joined.withColumn("n_hit", n_hit)
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", "n_hit", F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))).alias("contaminated"),
        "text_key", F.coalesce("spans", empty).alias("spans"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of every document of the documents table."""
    return contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
