"""Turns raw documents into packed training sequences.

Documents without recognisable language go, then all but one of each group of near
duplicates, then passages that occurred before, then documents contaminated with
benchmark items; what is left is packed.  Every stage takes and returns a table of
documents (the last one returns the packing) and works on all that the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.llm.decontamination import contamination
from scoutlake.llm.language_id import identify_languages
from scoutlake.llm.near_duplicates import near_duplicates
from scoutlake.llm.packing import pack
from scoutlake.llm.repeated_passages import remove_repeats
from scoutlake.session import work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose (doc_id, text_key) isn't in ``gone``."""
    keyed = docs.select(*COLUMNS).withColumn("text_key", F.xxhash64("text"))
    gone = gone.select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"))
    return keyed.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("text_key") == F.col("gone_key")), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts in no language: null texts and those without letters.  Learns from
    the documents' own language labels."""
    docs = docs.select(*COLUMNS)
    return identify_languages(docs, docs).where("lang_pred <> 'und'").select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates."""
    found = near_duplicates(docs)
    left = _without(docs, found.where("not kept"))
    # Rows repeated with their doc_id are all the smallest of their group.
    repeated = found.where("kept").groupBy("doc_id", "text_key").count().where("count > 1")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    repeated = repeated.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    once = left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return left.join(repeated, same, "left_anti").union(once).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that occurred before, and documents of which nothing is left."""
    cut = remove_repeats(docs.select(*COLUMNS)).where("n_removed = 0 or text <> ''")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more are benchmark passages."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where("contaminated")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the documents table.  Each stage's result is written to the
    shared work folder and read from there by the next one."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
