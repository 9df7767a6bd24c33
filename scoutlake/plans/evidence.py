"""Where delivered findings come from: whether research really retrieved their sources, and which
tools they say a company uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.functions.text import strip_ws
from scoutlake.operators import attempts
from scoutlake.plans.common import load
from scoutlake.plans.reviews import homepage_host
from scoutlake.plans.tiers import escalations, stage_answers
from scoutlake.session import work_dir

FINDING_KEY = ["origin", "row_id", "finding_pos"]


def _sourced(rows: DataFrame, origin: str, row_id: str, citations: str) -> DataFrame:
    """One row per finding with its trimmed source and whether the row's citations hold it.

    Sources are looked up before findings become rows, so citations aren't repeated for each."""
    cited = F.transform(F.coalesce(citations, F.array().cast("array<string>")), strip_ws)
    url = lambda f: F.nullif(strip_ws(f["source_url"]), F.lit(""))
    checked = F.transform("findings", lambda f: F.struct(
        url(f).alias("source_url"), F.coalesce(F.array_contains(cited, url(f)), F.lit(False)).alias("cited"),
        f["AI_tool_used"].alias("AI_tool_used"), f["business_function"].alias("business_function")))
    return rows.select(F.lit(origin).alias("origin"), F.col(row_id).alias("row_id"), "rcid", F.posexplode(checked).alias("pos", "f")).select(
        "origin", "row_id", (F.col("pos") + 1).cast("int").alias("finding_pos"), "rcid", "f.*")


def delivered_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every finding of the best research attempts ('research') and of the stage answers of tiered
    runs ('tier'), with ``source_url``, ``source_status``, tool and business function.

    ``source_status``: 'missing' without a source, 'cited' if the same answer cites it, else 'uncited'."""
    log, queue, calls, scores = load(spark, tables_dir, "research_log", "tier_queue", "tier_calls", "score_log")
    best = attempts.best_attempt(log.select("rcid", "preset", "seq", "error", "findings", "citations"))
    tiered = stage_answers(escalations(queue, calls, scores), calls).filter("good")
    found = _sourced(best, "research", "seq", "citations").unionByName(_sourced(tiered, "tier", "answer_id", "citation_urls"))
    status = F.when(F.col("source_url").isNull(), "missing").when(F.col("cited"), "cited").otherwise("uncited")
    return found.withColumn("source_status", status).drop("cited")


def verify_sources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checks the source of every delivered finding and counts the companies that lean on it.

    Writes two new tables below ``out_dir`` (a new folder below ``spark.checkpoint.dir`` by default):
    ``findings`` with all of them, and ``quarantine`` with those that name no source.  Both come from one
    evaluation, so they always agree.  Returns the checked findings."""
    folder = out_dir or work_dir(spark, "verified-sources")
    delivered_findings(spark, tables_dir).write.parquet(f"{folder}/findings")
    found = spark.read.parquet(f"{folder}/findings")
    found.filter("source_status = 'missing'").drop("source_url", "source_status").write.parquet(f"{folder}/quarantine")
    leaning = found.filter("source_url is not null").groupBy("source_url").agg(F.count_distinct("rcid").alias("companies_on_source"))
    return found.join(leaning, "source_url", "left").select(*FINDING_KEY, "rcid", "source_status", "companies_on_source")


def company_tools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tools each company uses over all research of it: how many findings name a tool, how many of
    these cite their source, from how many hosts, and for which business functions.

    A finding may name several tools, separated by commas; upper and lower case don't matter."""
    tools = F.array_distinct(F.filter(F.transform(F.split(F.lower("AI_tool_used"), ","), strip_ws), lambda t: t != ""))
    named = delivered_findings(spark, tables_dir).select(
        "rcid", F.explode(tools).alias("tool"), (F.col("source_status") == "cited").alias("cited"),
        homepage_host("source_url").alias("host"), F.nullif(strip_ws("business_function"), F.lit("")).alias("function"))
    return named.groupBy("rcid", "tool").agg(
        F.count("*").alias("findings"), F.count_if("cited").alias("cited"),
        F.size(F.collect_set(F.when(F.col("cited"), F.col("host")))).cast("long").alias("hosts"),
        F.array_sort(F.collect_set("function")).alias("functions"))
