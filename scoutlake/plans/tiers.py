"""Tiered runs: companies queued for research that starts with a quick check and goes
deeper only where an answer asks for it.

A company queued several times in a run has one row.  Its stage is the last tier of the
walk: the first tier's latest answer, then the next tier's latest answer if the answer
before asked for it and came first.  Calls that no answer asked for only count as cost.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scoutlake import schemas
from scoutlake.functions.text import is_blank, is_empty_text
from scoutlake.operators import attempts, responses, selection
from scoutlake.plans.common import load
from scoutlake.plans.research import SCREENED_STAGE, tier_label
from scoutlake.sources.logs import export_csv

TIERS = ("tier-quick", "tier-deeper", "tier-full")
DEEP_RESEARCH_SCORE = 3

FINDING = ("AI_tool_used", "use_case", "business_function", "evidence_summary", "source_url", "source_type")
ANSWER = f"struct<findings:array<struct<{', '.join(f'{c}:string' for c in FINDING)}, confidence:double>>, no_finding_reason:string>"

# Scored findings file: 20 columns in this order.
SCORED_LAYOUT = ["company_id", "company_name", "homepage_url", "industry", "founded_year", "research_stage_reached",
                 "online_presence_score", "website_alive", "research_cost_usd", "researched_at", "finding_id", "genai_adoption_found",
                 "adoption_confidence", *FINDING, "no_finding_reason"]


def answered() -> Column:
    """A tier call brought an answer: no error text and no failure status."""
    return is_empty_text("error") & F.coalesce(F.col("http_status") < 400, F.lit(True))


def escalations(queue: DataFrame, calls: DataFrame, scores: DataFrame, tiers: tuple[str, ...] = TIERS,
                min_score: int = DEEP_RESEARCH_SCORE) -> DataFrame:
    """Queued companies that ever scored high enough for deep research, one row per run and
    company: ``stage_reached`` ('1' without any answer), ``answer_id`` (the call that
    answered that stage) and ``total_cost`` of all its calls in the run.

    Answers are reduced to an id and an escalation flag before the shuffle."""
    promising = scores.filter(F.col("research_priority_score") >= min_score).select("rcid").distinct()
    entries = queue.select("run_id", "rcid").distinct().join(promising, "rcid", "left_semi")
    parsed = responses.with_tier_answer(
        calls.select("run_id", "rcid", "preset", "call_id", "cost_usd", F.when(answered(), F.col("call_id")).alias("answer"), "body"),
        F.col("body"))
    answer = [F.when(F.col("preset") == tier, F.col("answer")) for tier in tiers]
    walks = parsed.groupBy("run_id", "rcid").agg(
        F.sum("cost_usd").alias("cost"),
        *[F.max(a).alias(f"id{k}") for k, a in enumerate(answer)],
        *[F.max_by("escalate", a).alias(f"escalate{k}") for k, a in enumerate(answer)])
    stage, last, runs = F.lit(SCREENED_STAGE), F.lit(None).cast("long"), F.lit(True)
    for k in range(len(tiers)):
        runs = runs & F.col(f"id{k}").isNotNull()
        if k:
            runs = runs & F.col(f"escalate{k - 1}") & (F.col(f"id{k}") > F.col(f"id{k - 1}"))
        stage, last = F.when(runs, tier_label(k)).otherwise(stage), F.when(runs, F.col(f"id{k}")).otherwise(last)
    return entries.join(walks, ["run_id", "rcid"], "left").select(
        "run_id", "rcid", stage.alias("stage_reached"), last.alias("answer_id"),
        F.coalesce("cost", F.lit(0)).cast(schemas.MONEY_SUM).alias("total_cost"))


def stage_answers(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """The rows of ``escalations`` with the answer of their stage: ``researched_at``, ``good`` (it holds
    a JSON object), ``findings``, ``no_finding_reason`` and ``citation_urls``."""
    bodies = calls.select(F.col("call_id").alias("answer_id"), F.col("started_at").alias("researched_at"), "body")
    parsed = responses.with_tier_answer(rows.join(bodies, "answer_id", "left"), F.col("body"))
    answer = F.from_json("answer_json", ANSWER)
    return parsed.select(*rows.columns, "researched_at", F.col("parse_ok").alias("good"), answer["findings"].alias("findings"),
                         answer["no_finding_reason"].alias("no_finding_reason"), "citation_urls")


def scored_findings(answers: DataFrame) -> DataFrame:
    """One row per finding of each stage answer, or one that says why there is none."""
    rows = answers.select("*", F.posexplode_outer("findings").alias("pos", "finding"))
    found = F.col("pos").isNotNull()
    reason = F.when(is_blank("no_finding_reason"), "no_evidence").otherwise(F.col("no_finding_reason"))
    return rows.select(
        "run_id", "rcid", "stage_reached", "total_cost", "researched_at",
        F.coalesce(F.col("pos") + 1, F.lit(1)).cast("int").alias("finding_id"), found.alias("genai_adoption_found"),
        F.coalesce("finding.confidence", F.lit(0.0)).alias("adoption_confidence"), *[F.col(f"finding.{c}").alias(c) for c in FINDING],
        F.when(~found, reason).alias("no_finding_reason"))


def scored_findings_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The findings of tiered runs with company, stage, cost and confidence, one row per finding.

    With ``out_dir`` also writes the header CSV (20 columns, without the run id) and reports the number of
    companies and rows."""
    queue, calls, scores, searches, companies = load(spark, tables_dir, "tier_queue", "tier_calls", "score_log", "search_log", "companies")
    findings = scored_findings(stage_answers(escalations(queue, calls, scores), calls))
    year = F.substring("founded_date", 1, 4)
    about = selection.company_keys(companies, ["name", "homepage_url", "category_groups_list", "founded_date"]).select(
        "rcid", F.col("name").alias("company_name"), "homepage_url", F.col("category_groups_list").alias("industry"),
        F.when(year.rlike("^[0-9]{4}$"), year.cast("int")).alias("founded_year"))
    presence = attempts.last_per_key(scores.select("rcid", "seq", "online_presence_score"), ["rcid"]).drop("seq")
    sites = attempts.last_per_key(searches.select("rcid", "seq", F.col("website_check.is_alive").alias("website_alive")), ["rcid"]).drop("seq")
    rows = findings.join(about, "rcid", "left").join(presence, "rcid", "left").join(sites, "rcid", "left").select(
        "run_id", F.col("rcid").alias("company_id"), "company_name", "homepage_url", "industry", "founded_year",
        F.col("stage_reached").alias("research_stage_reached"), "online_presence_score", "website_alive",
        F.col("total_cost").alias("research_cost_usd"), "researched_at", *SCORED_LAYOUT[SCORED_LAYOUT.index("finding_id"):])
    if out_dir:
        # Every company of a run has exactly one finding numbered 1.
        seen = Observation("scored findings")
        n = export_csv(rows.observe(seen, F.count_if(F.col("finding_id") == 1).alias("companies")), f"{out_dir}/scored_findings", SCORED_LAYOUT)
        print(f"scored_findings_export: {seen.get['companies']} companies, {n} rows written", file=sys.stderr)
    return rows
