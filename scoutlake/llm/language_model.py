"""Interpolated modified Kneser-Ney word-pair model.

Counting.  Each task turns its texts into word hashes, counts words and pairs, and sends
sorted arrays of keys and counts to buckets of the key space, so the shuffle carries
one number per distinct pair and task.  Each bucket merges its arrays and writes them as
files to the shared folder: sorted pair keys with counts, what each context adds up
to, and sorted word hashes with their counts and numbers of different contexts.

Scoring.  Workers map these files into memory and look up the sorted distinct
keys of many texts at once, so they read only the parts they need and share them.

Words are known by 64-bit hashes and counted in 64-bit integers, so their counts are exact.
A pair's key has 32 bits of each word, and its count is stored to 24 significant bits.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.llm.words import WordHashes, slices, text_bytes
from scoutlake.session import work_dir

END, START = xxhash.xxh3_64_intdigest(b"\n end"), xxhash.xxh3_64_intdigest(b"\n start")
HIGH = np.uint64(32)
BUCKET_BYTES = 64_000_000
TOKENS_AT_ONCE = 6_000_000
COUNTED = "bucket int, kind string, keys binary, counts binary"
TOTALS = "tokens long, words long, pairs array<double>, contexts array<double>"


def tokens(texts: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts one after the other, each text ended by END, and
    where each text begins."""
    parts = []
    for text in texts:
        parts += [hashes.of(text), np.array([END], np.uint64)]
    begin = np.cumsum([0] + [len(parts[i]) + 1 for i in range(0, len(parts), 2)])[:-1]
    return np.concatenate(parts), begin


def pair_keys(words: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Per token the key of the word before it and itself."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[begin] = START
    return (before >> HIGH << HIGH) | (words >> HIGH)


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    begin = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[begin], np.add.reduceat(counts, begin, dtype=np.int64) if len(begin) else counts.astype(np.int64)


def _count_type(kind: str) -> type:
    """How counts are stored: those of pairs, by far the most, in half the room."""
    return np.float32 if kind in ("pair", "pairs", "contexts") else np.int64


def _bounds(buckets: int) -> np.ndarray:
    return np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)


def _dealt(kind: str, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Sorted keys cut into buckets."""
    cuts = [0, *np.searchsorted(keys, _bounds(buckets)), len(keys)]
    return pa.RecordBatch.from_arrays([
        pa.array(range(buckets), pa.int32()), pa.array([kind] * buckets),
        pa.array([keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        pa.array([counts[a:b].astype(_count_type(kind)).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
        ["bucket", "kind", "keys", "counts"])


def _count(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, words, pairs, held = WordHashes(), [], [], 0
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for i, j in slices(texts):
                found, begin = tokens(texts[i:j], hashes)
                words.append(found)
                pairs.append(pair_keys(found, begin))
                held += len(found)
                if held >= TOKENS_AT_ONCE:
                    yield _dealt("word", *np.unique(np.concatenate(words), return_counts=True), buckets)
                    yield _dealt("pair", *np.unique(np.concatenate(pairs), return_counts=True), buckets)
                    words, pairs, held = [], [], 0
        if held:
            yield _dealt("word", *np.unique(np.concatenate(words), return_counts=True), buckets)
            yield _dealt("pair", *np.unique(np.concatenate(pairs), return_counts=True), buckets)
    return run


def _store(folder: str, name: str, *arrays: np.ndarray) -> None:
    """Writes arrays of equal length as one file; a repeated task writes the same again."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(folder)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(part) as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).tobytes())
    filesystem.move(part, f"{path}/{name}")


def _of_kind(table: pa.Table, kind: str, key_type: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    rows = [r for r in table.to_pylist() if r["kind"] == kind]
    count_type = _count_type(kind)
    return (np.concatenate([np.frombuffer(r["keys"], key_type) for r in rows] or [np.zeros(0, key_type)]),
            np.concatenate([np.frombuffer(r["counts"], count_type) for r in rows] or [np.zeros(0, count_type)]))


def _how_many(counts: np.ndarray) -> np.ndarray:
    """Numbers of entries counted once, twice, three and four times, and of all above two."""
    return np.array([(counts == k).sum() for k in (1, 2, 3, 4)] + [(counts > 2).sum()], np.float64)


def _merge_pairs(folder: str, buckets: int):
    def run(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        keys, counts = merged(*_of_kind(table, "pair"))
        _store(folder, f"pairs-{bucket}", keys, counts.astype(np.float32))
        context = keys >> HIGH
        begin = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1]))) if len(keys) else []
        sums = [np.add.reduceat(x.astype(np.float64), begin) if len(keys) else np.zeros(0)
                for x in (counts, counts == 1, counts == 2, counts > 2)]
        _store(folder, f"contexts-{bucket}", context[begin].astype(np.uint64) if len(keys) else keys,
               *[s.astype(np.float32) for s in sums])
        followers, contexts = np.unique(keys << HIGH, return_counts=True)
        words = merged(*_of_kind(table, "word"))
        stats = pa.RecordBatch.from_arrays([
            pa.array([bucket], pa.int32()), pa.array(["pairs"]), pa.array([b""], pa.binary()),
            pa.array([_how_many(counts).astype(np.float32).tobytes()], pa.binary())], ["bucket", "kind", "keys", "counts"])
        return pa.Table.from_batches([_dealt("follower", followers, contexts, buckets), _dealt("word", *words, buckets), stats])
    return run


def _merge_words(folder: str):
    def run(table: pa.Table) -> pa.Table:
        words, counts = merged(*_of_kind(table, "word"))
        followers, contexts = merged(*_of_kind(table, "follower"))
        at = np.searchsorted(followers, words >> HIGH << HIGH)
        contexts = contexts[at] if len(words) else np.zeros(0, np.int64)
        _store(folder, f"words-{table['bucket'][0].as_py()}", words, counts, contexts)
        pairs = _of_kind(table, "pairs")[1].astype(np.float64).reshape(-1, 5).sum(axis=0)
        return pa.table({
            "tokens": pa.array([int(counts.sum())], pa.int64()), "words": pa.array([len(words)], pa.int64()),
            "pairs": pa.array([pairs.tolist()], pa.list_(pa.float64())),
            "contexts": pa.array([[*_how_many(contexts), float(contexts.sum())]], pa.list_(pa.float64()))})
    return run


def discounts(times: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and above, from the numbers
    of entries counted one to four times."""
    one, two, three, four = times[:4]
    if min(one, two, three) <= 0:
        return np.array([0, 0.5, 0.75, 0.9])
    y = one / (one + 2 * two)
    found = np.array([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


@dataclass
class Model:
    """Where a trained model lies and its totals; cheap to send to workers."""

    folder: str
    buckets: int
    tokens: int
    words: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    all_contexts: float
    unseen: float


class Lookup:
    """A model's files, mapped into memory when first needed."""

    def __init__(self, model: Model):
        self.model, self.files = model, {}
        self.bounds = _bounds(model.buckets)

    def _open(self, kind: str, bucket: int, columns: int) -> list[np.ndarray]:
        name = f"{kind}-{bucket}"
        if name not in self.files:
            filesystem, path = pyarrow.fs.FileSystem.from_uri(f"{self.model.folder}/{name}")
            if isinstance(filesystem, pyarrow.fs.LocalFileSystem):
                data = np.memmap(path, np.uint8, "r") if os.path.getsize(path) else np.zeros(0, np.uint8)
            else:  # the copy has no name any more, so it goes with this worker
                with filesystem.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
                    shutil.copyfileobj(source, copy)
                    copy.flush()
                    data = np.memmap(copy, np.uint8, "r") if copy.tell() else np.zeros(0, np.uint8)
            count_type = np.dtype(_count_type(kind))
            width = count_type.itemsize
            n = len(data) // (8 + width * columns)
            self.files[name] = [data[:8 * n].view(np.uint64)] + [
                data[8 * n + width * n * c:8 * n + width * n * (c + 1)].view(count_type) for c in range(columns)]
        return self.files[name]

    def find(self, kind: str, keys: np.ndarray, columns: int, shift: int = 0) -> np.ndarray:
        """Values of sorted distinct keys, a row for each column; 0 where a key is unknown."""
        out = np.zeros((columns, len(keys)), np.float64)
        cuts = [0, *np.searchsorted(keys << np.uint64(shift), self.bounds), len(keys)]
        for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                known, *values = self._open(kind, bucket, columns)
                if len(known):
                    at = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
                    hit = known[at] == keys[a:b]
                    for c in range(columns):
                        out[c, a:b] = np.where(hit, values[c][at], 0)
        return out

    def score(self, words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per token its count in training and its log10 probability."""
        m = self.model
        distinct, where = np.unique(words, return_inverse=True)
        count, contexts = self.find("words", distinct, 2)
        rest = m.unseen / (m.words + 1)
        if m.all_contexts:
            single = np.maximum(contexts - m.word_discounts[np.minimum(contexts, 3).astype(np.int64)], 0) / m.all_contexts + rest
        else:
            single = np.full(len(distinct), rest)
        pair, at = np.unique(pairs, return_inverse=True)
        seen = self.find("pairs", pair, 1)[0]
        context, of = np.unique(pair >> HIGH, return_inverse=True)
        total, once, twice, more = self.find("contexts", context, 4, 32)
        d = m.pair_discounts
        weight = np.where(total > 0, (d[1] * once + d[2] * twice + d[3] * more) / np.maximum(total, 1), 1)
        own = np.maximum(seen - d[np.minimum(seen, 3).astype(np.int64)], 0) / np.maximum(total, 1)[of]
        return count[where], np.log10(own[at] + weight[of][at] * single[where])


def train(texts: DataFrame) -> Model:
    """Counts a model over the column ``text``; null texts count as empty ones."""
    folder = work_dir(texts.sparkSession, "language-model")
    filesystem, path = pyarrow.fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4, -(-size // BUCKET_BYTES))
    counted = texts.select("text").mapInArrow(_count(buckets), COUNTED)
    partly = counted.groupBy("bucket").applyInArrow(_merge_pairs(folder, buckets), COUNTED)
    rows = partly.groupBy("bucket").applyInArrow(_merge_words(folder), TOTALS).collect()
    if not rows:  # no text at all: the model has empty files
        none = np.zeros(0, np.uint64)
        for bucket in range(buckets):
            for kind in ("pairs", "contexts", "words"):
                _store(folder, f"{kind}-{bucket}", none)
    pairs, contexts = (np.sum([r[k] for r in rows], axis=0) if rows else np.zeros(6) for k in ("pairs", "contexts"))
    taken = discounts(contexts)
    unseen = (taken[1] * contexts[0] + taken[2] * contexts[1] + taken[3] * contexts[4]) / contexts[5] if contexts[5] else 1.0
    return Model(folder, buckets, int(sum(r["tokens"] for r in rows)), sum(r["words"] for r in rows), discounts(pairs), taken,
                 float(contexts[5]), float(unseen))


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, lookup = WordHashes(), Lookup(model)
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for i, j in slices(texts, 12_000_000):
                words, begin = tokens(texts[i:j], hashes)
                count, logs = lookup.score(words, pair_keys(words, begin))
                base = np.log10((count + 1) / (model.tokens + model.words + 1))
                sums = [np.add.reduceat(x, begin) for x in (np.ones(len(words), np.int64), (count > 0).astype(np.int64), base, logs)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(i, j - i), *(pa.array(s) for s in sums)],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Scores texts with a trained model.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Words are split at
    ASCII white space with A-Z lower-cased, and each text ends with one end token, so
    null and empty texts have one token.  Returns one row per row: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10 probability with
    single word counts plus one), ``score`` (log10 probability under the model) and
    ``perplexity``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = docs.mapInArrow(_score(model), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document with a model of the documents outside the held-out
    seventh (by the checksum of their ids)."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")
