"""Packs tokenised documents into sequences of fixed length.

Only the number of pieces of each length matters for the packing, so Spark counts
them (at most ``capacity`` rows) and the fillings are found from these counts.
Bin completion: take the longest piece left, search the undominated ways to fill the
rest of its sequence by branch and bound, and repeat the best filling as often as
the counts allow.  Spark then numbers the pieces of each length and looks up
which sequence and which place the filling plan gives to that number.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlake.operators.components import checkpointed
from scoutlake.llm.words import text_bytes

CHUNKS_REMEMBERED = 300_000
BUCKETS = 64
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenIds(dict):
    """Token ids (as little-endian 32-bit bytes) of text chunks between spaces.

    A byte-level tokenizer never joins characters across a space that follows
    another character than white space, so chunks can be encoded one by one and
    remembered.  The chunk keeps the space before it.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        import regex
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as f:
            model = json.load(f)
        # The file writes each byte as a printable character: itself where it is
        # printable, else the next free character from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.inseparable = regex.compile(r"\s (?:\s|$)")

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CHUNKS_REMEMBERED:
            self.clear()
        value = self[chunk] = self.encode(" " + chunk)
        return value

    def of(self, text: str) -> bytes:
        if self.inseparable.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def _cut(tokenizer_file: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = TokenIds(tokenizer_file)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
                ids = ids_of.of(text.decode("utf-8", "replace")) + b"\0\0\0\0"
                total = len(ids) // 4
                # Whole sequences from the end; what is left over comes first.
                start, length = 0, total % capacity or capacity
                piece = 0
                while start < total:
                    out.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
                    start, length, piece = start + length, capacity, piece + 1
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([
                pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def best_filling(room: int, lengths: list[int], counts: dict[int, int], most_steps: int = 2000) -> list[int]:
    """Lengths that fill ``room`` best, longest first, at most ``counts`` of each.

    Branch and bound, depth-first.  Each branch takes the longest length that fits,
    as often as it can, so the first filling found is the best-fit one and serves as
    incumbent.  A branch ends where all shorter pieces together can't beat the
    incumbent's waste.  Fillings that leave room for a piece still at hand are
    dominated by the one with it: they are passed through, never kept.  The search
    ends with the incumbent after ``most_steps`` fillings.
    """
    below = list(accumulate(n * counts[n] for n in lengths))
    best, least_waste, steps = [], room, 0
    chosen: list[tuple[int, int]] = []

    def extend(end: int, left: int) -> None:
        nonlocal best, least_waste, steps
        for i in range(bisect_right(lengths, left, 0, end) - 1, -1, -1):
            if left - below[i] >= least_waste:
                return
            n = lengths[i]
            for times in range(min(left // n, counts[n]), 0, -1):
                steps += 1
                chosen.append((n, times))
                rest = left - n * times
                if rest < least_waste:
                    best, least_waste = list(chosen), rest
                if rest and least_waste:
                    extend(i, rest)
                chosen.pop()
                if not least_waste or steps > most_steps:
                    return

    if room:
        extend(len(lengths), room)
    return [n for n, times in best for _ in range(times)]


def filling_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: rows (length, first, after, sequence, offset) say that
    the pieces of a length numbered first to after - 1 go to the sequences from
    ``sequence`` on, one to each, at ``offset``."""
    left = {n: c for n, c in counts.items() if c > 0}
    used = dict.fromkeys(left, 0)
    lengths = sorted(left)
    plan, sequence = [], 0
    while lengths:
        longest = lengths[-1]
        left[longest] -= 1
        filling = [longest, *best_filling(capacity - longest, lengths, left)]
        left[longest] += 1
        times = min(left[n] // filling.count(n) for n in set(filling))
        offset = 0
        for n in filling:
            plan.append((n, used[n], used[n] + times, sequence, offset))
            used[n] += times
            left[n] -= times
            offset += n
        lengths = [n for n in lengths if left[n]]
        sequence += times
    return plan


def pack(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048) -> DataFrame:
    """Packs documents into as few sequences of ``capacity`` tokens as it can.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  A
    document is its token ids and one id 0 as end mark, so null and empty texts
    take one place.  Longer documents are cut into whole sequences; what is left
    over is the first piece.  ``tokenizer_file`` is a byte-level BPE file in JSON and
    defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset``.  Pieces follow each other without
    gaps from offset 0.  Repeated rows are packed once for each row.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = checkpointed(docs.mapInArrow(
        _cut(tokenizer_file, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long"))
    spread = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(BUCKETS)))
    counted = spread.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket")
    counted = checkpointed(counted.withColumn("earlier", F.sum("count").over(before) - F.col("count")))
    counts = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        filling_plan(counts, capacity), "length long, first long, after long, sequence long, offset long")
    numbered = spread.withColumn("number", F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")) - 1)
    numbered = numbered.join(counted.select("length", "bucket", "earlier"), ["length", "bucket"])
    numbered = numbered.withColumn("number", F.col("number") + F.col("earlier"))
    placed = numbered.join(F.broadcast(plan), [
        numbered["length"] == plan["length"], F.col("number") >= F.col("first"), F.col("number") < F.col("after")])
    return placed.select("doc_id", "piece", "start", numbered["length"], "ids_crc32",
                         (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"))
