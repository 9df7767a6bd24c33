"""Toxicity of texts from their nearest labelled examples.

Terms are whole words and their first letters, so that inflected forms of a word
count as well.  Terms that tell toxic from clean examples make up the vocabulary;
their weights come from their counts over all documents.
Examples lie in blocks of an inverted index, each with the largest weight of every term
in it.  A query bounds its cosine with each block by these and scores blocks from the
highest bound on, until no block left can hold a nearer example: the nearest examples are exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.operators.components import checkpointed
from scoutlake.llm.words import WORDS_REMEMBERED, text_bytes

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)
BLOCK = 64
NEAREST = 15
LEAST_DEVIATIONS = 7


def terms_of(word: str) -> set[str]:
    return {word} | {f"{word[:n]}*" for n in PREFIXES if len(word) >= n}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(text_bytes(batch.column("text")), batch.column("toxic").to_pylist()):
            words = set(WORD.findall(text.decode("utf-8", "replace").lower()))
            counts[toxic].update(set().union(*map(terms_of, words)) if words else ())
    terms = list(counts[0].keys() | counts[1].keys())
    for i in range(0, len(terms), 10_000):
        part = terms[i:i + 10_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), *(pa.array([c[t] for t in part], pa.int64()) for c in counts)], ["term", "clean", "toxic"])


class Vocabulary(dict):
    """Numbers of the chosen terms in each word, as a tuple; remembers words."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.number = {term: i for i, term in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > WORDS_REMEMBERED:
            self.clear()
        value = self[word] = tuple(self.number[t] for t in terms_of(word) if t in self.number)
        return value

    def __reduce__(self):
        return Vocabulary, (list(self.number),)

    def count(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the terms in a text and how often each occurs."""
        found = [t for terms in map(self.__getitem__, WORD.findall(text.decode("utf-8", "replace").lower())) if terms for t in terms]
        return np.unique(np.array(found, np.int64), return_counts=True)


def weights_of(terms: np.ndarray, n: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of a text's terms, of unit length."""
    weight = (1 + np.log(n)).astype(np.float32) * idf[terms]
    return weight / max(float(np.sqrt((weight ** 2).sum())), 1e-12)


class Examples:
    """Block-max inverted index over labelled examples."""

    def __init__(self, rows: list[tuple[int, int, np.ndarray, np.ndarray]], terms: int):
        held = sorted((r for r in rows if len(r[2])), key=lambda r: (r[2][int(np.argmax(r[3]))], r[0] or 0))
        empty = [r[1] for r in rows if not len(r[2])]
        toxic = sum(r[1] for r in rows)
        self.prior = (toxic + 0.5) / (len(rows) + 1)
        self.without_terms = (sum(empty) + 0.5) / (len(empty) + 1)
        self.ids, self.toxic = np.array([r[0] or 0 for r in held], np.int64), np.array([r[1] for r in held], np.float32)
        blocks = max(1, -(-len(held) // BLOCK))
        self.weights = np.zeros((terms, blocks * BLOCK), np.float32)
        for i, (_, _, numbers, values) in enumerate(held):
            self.weights[numbers, i] = values
        self.most = self.weights.reshape(terms, blocks, BLOCK).max(axis=2)

    def nearest(self, terms: np.ndarray, weight: np.ndarray, k: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples, nearest first."""
        bound = weight @ self.most[terms]
        order = np.argsort(-bound, kind="stable")
        where, cosine, done, width = np.zeros(0, np.int64), np.zeros(0, np.float32), 0, 4
        while done < len(order) and bound[order[done]] > 0 and (len(cosine) < k or bound[order[done]] > cosine[-1]):
            at = (order[done:done + width, None] * BLOCK + np.arange(BLOCK)).ravel()
            where = np.concatenate((where, at))
            cosine = np.concatenate((cosine, weight @ self.weights[terms[:, None], at]))
            best = np.lexsort((where, -cosine))[:k]
            where, cosine = where[best], cosine[best]
            done, width = done + width, width * 2
        return where[cosine > 0], cosine[cosine > 0]

    def score(self, terms: np.ndarray, weight: np.ndarray) -> tuple[float, list[dict]]:
        where, cosine = self.nearest(terms, weight) if len(terms) and len(self.ids) else ([], [])
        if not len(where):
            return self.without_terms, []
        votes = float((cosine * self.toxic[where]).sum())
        evidence = [{"doc_id": int(self.ids[w]), "cosine": float(c), "toxic": int(self.toxic[w])} for w, c in zip(where[:3], cosine)]
        return (votes + 0.2 * self.prior) / (float(cosine.sum()) + 0.2), evidence


def _counts(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vocabulary.count(text) for text in text_bytes(batch.column("text"))]
            terms, n = (pa.array([x[i] for x in found], pa.list_(pa.int64())) for i in (0, 1))
            yield batch.drop_columns("text").append_column("terms", terms).append_column("n", n)
    return run


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, examples = model.value
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))
        for batch in batches:
            found = []
            for terms, n in zip(batch.column("terms").to_pylist(), batch.column("n").to_pylist()):
                terms = np.array(terms, np.int64)
                found.append(examples.score(terms, weights_of(terms, np.array(n, np.int64), idf)))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([min(1.0, max(0.0, s)) for s, _ in found], pa.float64()),
                pa.array([e for _, e in found], kind)], ["doc_id", "score", "evidence"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, most_examples: int = 20_000, most_terms: int = 1500) -> DataFrame:
    """A toxicity score for every document.

    ``docs`` needs ``doc_id`` (long) and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1)
    for the documents to learn from.  Other columns are ignored.  Learns from at most
    ``most_examples`` labelled documents, chosen by the hash of their ids.  Equal texts are one
    example with the label that most of them have, toxic on a tie.  ``most_terms`` bounds the vocabulary.

    Returns one row per document: ``doc_id``, ``score`` (share of toxic examples among the
    nearest, weighted by cosine and drawn slightly to the overall share) and
    ``evidence`` (the nearest examples).  Texts without any vocabulary term, null and
    empty ones too, get the share of toxic examples among such texts.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples)
    examples = checkpointed(docs.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic")))
    counted = examples.select("text", "toxic").mapInArrow(_count_terms, "term string, clean long, toxic long").groupBy(
        "term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic >= 3")
    size = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    clean, toxic = size.get(0, 0) + 1.0, size.get(1, 0) + 1.0
    # How far the term's shares in the two classes lie apart, in standard deviations.
    share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    sure = (F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    kept = counted.withColumn("sure", sure).where(F.abs("sure") >= LEAST_DEVIATIONS).orderBy(F.desc(F.abs("sure")), "term").limit(most_terms)
    vocabulary = Vocabulary([r["term"] for r in kept.collect()])
    held = checkpointed(docs.mapInArrow(_counts(vocabulary), "doc_id long, terms array<bigint>, n array<bigint>"))
    documents = np.ones(len(vocabulary.number))
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        documents[term] += n
    idf = np.log((held.count() + 2) / documents).astype(np.float32)
    labelled = examples.select("doc_id", "toxic", "text").mapInArrow(
        _counts(vocabulary), "doc_id long, toxic int, terms array<bigint>, n array<bigint>")
    rows = []
    for r in labelled.collect():
        terms = np.array(r["terms"], np.int64)
        rows.append((r["doc_id"], r["toxic"], terms, weights_of(terms, np.array(r["n"], np.int64), idf)))
    model = spark.sparkContext.broadcast((idf, Examples(rows, len(idf))))
    return held.mapInArrow(_score(model), "doc_id long, score double, evidence array<struct<doc_id long, cosine double, toxic int>>")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third
    (by the checksum of their ids)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")
