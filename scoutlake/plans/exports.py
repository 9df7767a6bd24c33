"""The deliverable tables and their CSV layouts."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.functions.text import null_to_empty, sanitize
from scoutlake.operators import attempts, reshape, selection
from scoutlake.plans.common import load
from scoutlake.sources.logs import export_csv, write_dataset

FINDING_COLUMNS = ["finding_id", "AI_tool_used", "use_case", "business_function", "evidence_description",
                   "source_url", "source_type"]
TOKEN_COLUMNS = ["cost_usd", "input_tokens", "output_tokens", "total_tokens"]

# Production findings file: 26 columns in this order.
PRODUCTION_LAYOUT = ["company_id", "company_name", "homepage_url", "short_description", "research_priority_score",
                     "preset", "genai_adoption_found", "no_finding_reason", "no_finding_analysis", "finding_count",
                     *FINDING_COLUMNS, *TOKEN_COLUMNS, "search_results_count", "response_id", "response_status",
                     "run_id", "error"]

# Experiment findings file: the production layout without run id and no-finding analysis.
EXPERIMENT_LAYOUT = [c for c in PRODUCTION_LAYOUT if c not in ("run_id", "no_finding_analysis")]

# Wide search table: 27 columns.
SEARCH_WIDE_LAYOUT = ["rcid", "name", "short_description", "homepage_url", "website_alive", "website_status_code",
                      "website_error", "search_query", "search_answer", "search_result_count", "search_error",
                      *[f"result_{i}_{k}" for i in range(1, 6) for k in ("title", "url", "snippet")], "timestamp"]

# Enriched scores table: 11 columns.
ENRICHED_SCORE_LAYOUT = ["rcid", "name", "short_description", "category_list", "category_groups_list", "homepage_url",
                         "founded_date", "online_presence_score", "research_priority_score", "reasoning", "error"]


def finding_rows(attempts_df: DataFrame, layout: list[str]) -> DataFrame:
    """Attempts as one row per finding in a findings layout (plus seq and
    finding_pos)."""
    parent = [c for c in attempts_df.columns if c != "findings"]
    e = reshape.explode_findings(attempts_df, parent=parent)
    named = e.select(
        "*",
        F.col("rcid").alias("company_id"),
        F.col("priority").alias("research_priority_score"),
        F.col("findings_count").alias("finding_count"),
    )
    return named.select("seq", "finding_pos", *layout)


def blank_zero_costs(df: DataFrame) -> DataFrame:
    """For files only: zero cost and token values are written blank."""
    return df.withColumns({c: F.when(F.col(c) != 0, F.col(c)) for c in TOKEN_COLUMNS if c in df.columns})


def findings_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The deliverable: best attempt per company and preset, one row per
    finding, production layout.  With ``out_dir`` also writes the header CSV
    (zero costs and tokens blank in the file only)."""
    log = load(spark, tables_dir, "research_log")
    best = attempts.best_attempt(log).drop("ok", "first_seq")
    rows = finding_rows(best, PRODUCTION_LAYOUT)
    if out_dir:
        export_csv(blank_zero_costs(rows), f"{out_dir}/findings", PRODUCTION_LAYOUT)
    return rows


def experiment_findings_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Experiment attempts (no run id), every attempt, one row per finding in
    the experiment layout.  With ``out_dir`` writes a header CSV per preset and
    priority."""
    log = load(spark, tables_dir, "research_log").filter(F.col("run_id").isNull())
    rows = finding_rows(log, EXPERIMENT_LAYOUT)
    if out_dir:
        export_csv(
            rows.withColumns({"by_preset": F.col("preset"), "by_priority": F.col("research_priority_score")}),
            f"{out_dir}/experiment_findings", EXPERIMENT_LAYOUT, partition_by=["by_preset", "by_priority"])
    return rows


def search_wide_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The search log as the wide table: one row per attempt, five hit slots."""
    rows = reshape.wide_search_rows(load(spark, tables_dir, "search_log"))
    if out_dir:
        n = export_csv(rows, f"{out_dir}/search_wide", SEARCH_WIDE_LAYOUT)
        print(f"search_wide_export: {n} rows written", file=sys.stderr)
    return rows


def enriched_score_export(spark: SparkSession, tables_dir: str, tag: str = "v1", out_dir: str | None = None) -> DataFrame:
    """Score rows of a tag with company metadata, sanitized, 11 columns."""
    scores, companies = load(spark, tables_dir, "score_log", "companies")
    meta = selection.company_keys(
        companies, ["short_description", "category_list", "category_groups_list", "homepage_url", "founded_date"]).drop("seq")
    j = scores.filter(F.col("tag") == tag).join(meta, "rcid", "left")
    text = ["short_description", "category_list", "category_groups_list", "homepage_url", "founded_date"]
    rows = j.select(
        "seq", "rcid", sanitize("name").alias("name"),
        *[sanitize(null_to_empty(c)).alias(c) for c in text],
        "online_presence_score", "research_priority_score",
        sanitize("reasoning").alias("reasoning"), sanitize(null_to_empty("error")).alias("error"),
    )
    if out_dir:
        export_csv(rows, f"{out_dir}/enriched_scores_{tag}", ENRICHED_SCORE_LAYOUT)
    return rows


def candidate_extract(spark: SparkSession, tables_dir: str, min_priority: int = 4, tag: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Research candidates in queue order with metadata.  With ``out_dir``
    overwrites the candidate snapshot in queue order and writes the distinct
    qualifying keys per priority and the qualifying keys without metadata."""
    scores, companies = load(spark, tables_dir, "score_log", "companies")
    cands = selection.select_candidates(scores, companies, min_priority=min_priority, tag=tag)
    rows = selection.order_queue(cands).select(
        "rcid", "name", "homepage_url", "short_description", F.col("priority").alias("research_priority_score"),
        "online_presence_score", "category_list", "queue_rank")
    if out_dir:
        s = scores if tag is None else scores.filter(F.col("tag") == tag)
        write_dataset(rows, f"{out_dir}/candidates", ["queue_rank"])
        write_dataset(selection.candidate_counts(s, min_priority), f"{out_dir}/candidate_counts",
                      [F.col("research_priority_score").desc()])
        write_dataset(selection.orphan_scores(s, companies, min_priority), f"{out_dir}/orphan_scores", ["rcid"])
    return rows
