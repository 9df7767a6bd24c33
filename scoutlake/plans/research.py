"""Research jobs: budgeted research passes, preset experiments, escalating
tiered research, and keeping the best-attempt snapshot current."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from scoutlake import schemas
from scoutlake.operators import attempts, reports, responses, selection
from scoutlake.operators.components import checkpointed
from scoutlake.operators.enrich import NO_RESPONSE, latest_calls
from scoutlake.operators.journal import remembered
from scoutlake.operators.ordered import running
from scoutlake.plans.common import load
from scoutlake.plans.exports import EXPERIMENT_LAYOUT, finding_rows
from scoutlake.plans.logstore import append_batch, next_seq, number_rows, whole_log
from scoutlake.plans.screening import iso_utc
from scoutlake.session import work_dir
from scoutlake.sources.logs import export_csv
from scoutlake.sources.store import Store

FINDINGS_SCHEMA = "struct<findings:array<struct<finding_id:int, AI_tool_used:string, use_case:string, business_function:string, evidence_description:string, source_url:string, source_type:string>>, no_finding_reason:string>"


def research_attempts(requests: DataFrame, calls: DataFrame, modes: dict[str, str], run_id: str | None) -> DataFrame:
    """Research attempts in the log layout for requests (rcid, preset, priority,
    name, homepage_url, short_description) from the latest recorded research
    call of each key and preset.  Failures keep cost and tokens."""
    calls = calls.join(requests.select("rcid", "preset"), ["rcid", "preset"], "left_semi")
    latest = latest_calls(calls, "research", by_preset=True).withColumn("_call_err", F.col("error"))
    outcome = responses.parse_research_responses(
        latest, modes, keep=("http_status", "_call_err", "duration_ms", "started_at"))
    j = requests.join(outcome, ["rcid", "preset"], "left")
    answer = F.from_json(F.col("answer_json"), FINDINGS_SCHEMA)
    missing = F.col("call_id").isNull()
    error = (
        F.when(missing, F.lit(NO_RESPONSE))
        .when(F.col("error_kind") == "transport", F.coalesce(
            F.col("_call_err"), F.concat(F.lit("http_error: "), F.col("http_status").cast("string")),
            F.lit("transport: body is not a JSON object")))
        .when(F.col("error_kind").isNotNull(), F.col("error_kind"))
    )
    return j.select(
        "rcid", F.col("name").alias("company_name"), "homepage_url", "short_description", "preset", "priority",
        F.lit(run_id).cast("string").alias("run_id"),
        F.col("adopted").alias("genai_adoption_found"), "findings_count",
        answer["findings"].alias("findings"), answer["no_finding_reason"].alias("no_finding_reason"),
        F.lit(None).cast("string").alias("no_finding_analysis"),
        F.col("cost").cast("decimal(18,8)").alias("cost_usd"),
        "input_tokens", "output_tokens", "total_tokens",
        F.size("citations").cast("int").alias("search_results_count"),
        "response_id", "model_used", "response_status", "citations",
        error.alias("error"),
        (F.coalesce(F.col("http_status").isin(*responses.AUTH_STATUS), F.lit(False))).alias("fatal"),
        F.col("preview").alias("raw_content_preview"),
        (F.col("duration_ms") / 1000.0).alias("duration_seconds"),
        iso_utc(F.col("started_at")).alias("timestamp"),
    )


def research_rows(scores: DataFrame, companies: DataFrame, log: DataFrame, calls: DataFrame, presets: DataFrame, run_id: str,
                  preset: str = "deep", n: int = 50, priorities=(5, 4), seed: int = 2026, cap_usd: float | None = 200.0,
                  count_failed_cost: bool = True) -> DataFrame:
    """New research log lines: the admitted attempts of one research pass (see ``research_pass``)."""
    cands = selection.select_candidates(scores, companies)
    sample = selection.stratified_sample(cands, n=n, priorities=priorities, seed=seed)
    done = log.filter((F.col("preset") == preset) & attempts.ok("error")).select("rcid").distinct()
    todo = sample.join(done, "rcid", "left_anti").select(
        "rcid", F.lit(preset).alias("preset"), F.col("research_priority_score").alias("priority"),
        "name", "homepage_url", "short_description")
    # Written once: the spending so far, the stop point and the admitted rows all read this copy.
    tried = checkpointed(research_attempts(todo, calls, responses.extraction_modes(presets), run_id))
    queued = tried.withColumn("_q", F.struct((-F.col("priority")).alias("p"), F.col("rcid").alias("k")))
    cost = F.coalesce(F.col("cost_usd"), F.lit(0).cast("decimal(18,8)"))
    if not count_failed_cost:
        cost = F.when(attempts.ok("error"), cost).otherwise(F.lit(0).cast("decimal(18,8)"))
    bucket = (-F.col("priority")).cast("long") * F.lit(1 << 40) + F.floor(F.col("rcid") / F.lit(1 << 16))
    spent = running(queued, [], ["_q"], {"_spent": ("sum", cost), "_fatal": ("max", F.col("fatal").cast("int"))},
                    bucket=bucket, inclusive=False)
    blocked = (F.coalesce(F.col("_fatal"), F.lit(0)) > 0)
    if cap_usd is not None:
        blocked = blocked | (F.col("_spent") >= F.lit(cap_usd).cast("decimal(18,8)"))
    stop = spent.filter(blocked).agg(F.min("_q").alias("_stop")).first()["_stop"]
    admitted = queued
    if stop is not None:
        admitted = queued.filter(F.col("_q") < F.struct(F.lit(stop["p"]).alias("p"), F.lit(stop["k"]).alias("k")))
    return number_rows(admitted.withColumn("_p", -F.col("priority")), next_seq(log), ["_p", "rcid"], bucket=bucket)


def new_run_id(kind: str) -> str:
    return f"{kind}_{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}"


def research_pass(spark: SparkSession, tables_dir: str, preset: str = "deep", n: int = 50,
                  priorities=(5, 4), seed: int = 2026, cap_usd: float | None = 200.0, run_id: str | None = None,
                  log_dir: str | None = None, count_failed_cost: bool = True) -> DataFrame:
    """Research a stratified sample under one preset, highest priority first,
    skipping keys already researched successfully, until the spending cap or
    a fatal error; append the admitted attempts to the research log.

    Sampling comes before the resume check, so a rerun finishes the same
    sample.  Spend is a running total in queue order (failed calls count,
    since they are paid); the call that reaches the cap is kept."""
    scores, companies, base, calls, presets = load(
        spark, tables_dir, "score_log", "companies", "research_log", "provider_calls", "presets")
    log_dir = log_dir or work_dir(spark, "research_log")
    log = whole_log(spark, base, log_dir, schemas.RESEARCH_LOG)
    rows = research_rows(scores, companies, log, calls, presets, run_id or new_run_id(f"research_{preset}"), preset, n, priorities, seed,
                         cap_usd, count_failed_cost)
    return append_batch(spark, rows, log_dir, schemas.RESEARCH_LOG)


def preset_experiment(spark: SparkSession, tables_dir: str, n: int = 25, seed: int = 2026,
                      out_dir: str | None = None) -> DataFrame:
    """Research the same stratified sample under every research preset from
    recorded responses, export the findings per preset and priority (with
    ``out_dir``), and summarise per preset and priority."""
    scores, companies, calls, presets = load(spark, tables_dir, "score_log", "companies", "provider_calls", "presets")
    research = presets.filter(F.col("next_tier").isNull() & ~F.col("preset").startswith("tier-"))
    sample = selection.stratified_sample(selection.select_candidates(scores, companies), n=n, priorities=(4, 5), seed=seed)
    grid = attempts.with_each_preset(
        sample.select("rcid", F.col("research_priority_score").alias("priority"), "name", "homepage_url", "short_description"),
        attempts.preset_names(research))
    tried = research_attempts(grid, calls, responses.extraction_modes(presets), None)
    tried = number_rows(tried, 0, ["rcid", "preset"])
    if out_dir:
        rows = finding_rows(tried, EXPERIMENT_LAYOUT)
        export_csv(rows.withColumns({"by_preset": F.col("preset"), "by_priority": F.col("research_priority_score")}),
                   f"{out_dir}/experiment_findings", EXPERIMENT_LAYOUT, partition_by=["by_preset", "by_priority"])
    return reports.experiment_summary(tried)


# ------------------------------------------------------------------ tiers

TIER_STAGES = ("2A", "2B", "3")
SCREENED_STAGE = "1"


def tier_chain(presets: DataFrame) -> list[tuple[str, float]]:
    """Tier presets in escalation order (root first) with unit costs, from the
    preset configuration table.  A chain of any length is followed whole; two
    chains, or a chain that runs in a circle, are a configuration error."""
    rows = presets.filter(F.col("preset").startswith("tier-") | F.col("next_tier").isNotNull()).select(
        "preset", "next_tier", "unit_cost_usd").collect()
    following = {r["preset"]: r["next_tier"] for r in rows}
    cost = {r["preset"]: r["unit_cost_usd"] for r in rows}
    roots = sorted(following.keys() - set(following.values()))
    if len(roots) > 1:
        raise ValueError(f"several tier chains begin in the presets: {', '.join(roots)}")
    chain = []
    tier = roots[0] if roots else None
    while tier in following:
        chain.append((tier, cost[tier]))
        tier = following.pop(tier)
    if following:
        raise ValueError(f"tier presets that no chain reaches: {', '.join(sorted(following))}")
    return chain


def tier_label(k: int) -> str:
    """Stage label of the tier at place ``k`` of the chain."""
    return TIER_STAGES[k] if k < len(TIER_STAGES) else str(k + 1)


def _tier_walk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid company with the outcome of its escalation along the tier
    chain, and ``_first_call``, the start of its first tier call.

    One grouped aggregate per company picks its latest call of each tier (a
    ``max_by`` is partially aggregated, so a company with very many calls is
    reduced before the shuffle), each picked answer is parsed once, and a
    single join attaches them to the companies.  The walk along the chain is
    then plain column logic: a tier runs when every tier before it ran and
    recommended escalation and the tier has an answer."""
    companies, calls, presets = load(spark, tables_dir, "companies", "provider_calls", "presets")
    chain = tier_chain(presets)
    base = selection.valid_company_keys(companies, []).select(
        F.col("rcid").cast("long").alias("rcid"), F.col("name_clean").alias("name"))
    tier = calls.filter(F.col("service") == "tier").select("rcid", "preset", "call_id", "body", "started_at")
    latest = tier.groupBy("rcid").agg(
        F.min("started_at").alias("_first_call"),
        *[F.max_by(F.struct("body", "started_at"), F.when(F.col("preset") == p, F.col("call_id"))).alias(f"_c{k}")
          for k, (p, _) in enumerate(chain)],
    )
    for k in range(len(chain)):
        latest = responses.with_tier_answer(latest, F.col(f"_c{k}.body"), prefix=f"_t{k}_")
    walk = base.join(latest, "rcid", "left")
    for k in range(len(chain)):
        ran_before = F.lit(True) if k == 0 else F.col(f"_s{k - 1}") & F.col(f"_t{k - 1}_escalate")
        walk = walk.withColumn(f"_s{k}", F.coalesce(ran_before & F.col(f"_c{k}").isNotNull(), F.lit(False)))

    def deepest(field: str, default: Column) -> Column:
        v = default
        for k in range(len(chain)):
            v = F.when(F.col(f"_s{k}"), F.col(f"_c{k}.started_at") if field == "last_call_at" else F.col(f"_t{k}_{field}")).otherwise(v)
        return v

    stage = F.lit(SCREENED_STAGE)
    run = F.lit(0)
    cost = F.lit(0).cast("decimal(28,8)")
    for k, (_, unit) in enumerate(chain):
        stage = F.when(F.col(f"_s{k}"), F.lit(tier_label(k))).otherwise(stage)
        run = run + F.col(f"_s{k}").cast("int")
        cost = cost + F.when(F.col(f"_s{k}"), F.lit(unit).cast("decimal(18,8)")).otherwise(F.lit(0).cast("decimal(18,8)"))
    return walk.select(
        "rcid", "name", stage.alias("stage_reached"), run.cast("int").alias("tiers_run"),
        cost.cast("decimal(28,8)").alias("total_cost"),
        deepest("n_findings", F.lit(0)).cast("int").alias("n_findings"),
        deepest("max_confidence", F.lit(0.0)).alias("max_confidence"),
        deepest("adopted", F.lit(None).cast("boolean")).alias("adopted"),
        deepest("escalate", F.lit(False)).alias("escalate"),
        deepest("escalation_reason", F.lit(None).cast("string")).alias("escalation_reason"),
        deepest("last_call_at", F.lit(None).cast("timestamp")).alias("last_call_at"),
        "_first_call",
    )


def tiered_research(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Escalating research over every valid company: the quick tier first,
    then each next tier only for answers that recommend escalation.  Reports
    the last stage reached ('1' when no tier answered), the tiers run, total
    cost at the presets' unit costs, and the last answer's findings."""
    return _tier_walk(spark, tables_dir).drop("_first_call")


def stage_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tiered run (the UTC day of a company's first tier call): companies
    processed, the last key, cost, findings, companies per stage reached,
    percent of all valid companies and mean cost per processed company.

    Companies without a tier call form one more group, so the total needed
    for the percentage comes from the same aggregate; it is added with a
    window over the per-run rows, which number one per day."""
    walk = _tier_walk(spark, tables_dir)
    stages = [tier_label(k) for k in range(max(len(TIER_STAGES), len(tier_chain(load(spark, tables_dir, "presets")))))]
    run_id = F.when(F.col("_first_call").isNotNull(), F.concat(
        F.lit("tiered_"), F.date_format(F.to_utc_timestamp("_first_call", F.current_timezone()), "yyyyMMdd")))
    a = walk.withColumn("run_id", run_id).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("processed"),
        F.max_by("rcid", F.struct("last_call_at", "rcid")).alias("last_rcid"),
        F.sum("total_cost").cast("decimal(28,8)").alias("cost"),
        F.sum("n_findings").cast("long").alias("findings"),
        *[F.count_if(F.col("stage_reached") == s).alias(f"stage_{s}") for s in stages],
    )
    a = a.withColumn("_total", F.sum("processed").over(Window.partitionBy())).filter(F.col("run_id").isNotNull())
    return a.select(
        "run_id", "processed", "last_rcid", "cost", "findings", *[f"stage_{s}" for s in stages],
        reports._ratio(F.col("processed") * 100, F.col("_total")).alias("pct_complete"),
        F.try_divide(F.col("cost"), F.col("processed")).cast("decimal(28,8)").alias("mean_cost"),
    )


# ------------------------------------------------------------------ snapshot

BEST = "best_attempts"
SNAPSHOT = StructType([*schemas.RESEARCH_LOG, StructField("first_seq", LongType()), StructField("part", IntegerType())])


def upsert_best_attempts(spark: SparkSession, new_rows: DataFrame, snapshot_dir: str) -> None:
    """Adds new attempts to a best-attempt snapshot.

    Only the best of the new attempts are written, so a small batch writes little however large the snapshot is.
    Readers merge these parts: the best-attempt rule over them equals the rule over the whole log, and adding the same
    attempts twice changes nothing.  ``fold_snapshot`` makes one part of them now and then."""
    new = attempts.best_attempt(new_rows.select(*schemas.RESEARCH_LOG.fieldNames()))
    Store(spark, snapshot_dir).extend(BEST, new.drop("ok"))


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The best attempt per company and preset over everything added so far."""
    parts = Store(spark, snapshot_dir).read(BEST, SNAPSHOT)
    # An attempt added twice is in two parts; the part makes its lines differ, so that one of them is picked.
    lines = parts.withColumn("line", F.shiftleft("seq", 20) + F.col("part"))
    return attempts.best_attempt(lines, seq="line").drop("line", "part")


def read_snapshot_findings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The findings of the snapshot in the production layout."""
    from scoutlake.plans.exports import PRODUCTION_LAYOUT

    return finding_rows(read_snapshot(spark, snapshot_dir).drop("ok", "first_seq"), PRODUCTION_LAYOUT)


def fold_snapshot(spark: SparkSession, snapshot_dir: str) -> None:
    """Replaces the parts of a snapshot by one.  Readers that began before keep reading the old parts."""
    Store(spark, snapshot_dir).replace(BEST, read_snapshot(spark, snapshot_dir).drop("ok").withColumn("part", F.lit(0)))


def research_waves(spark: SparkSession, queue: DataFrame, provider, log_dir: str, run_id: str,
                   modes: dict[str, str], cap_usd: float | None, unit_cost_max: float, wave_max: int = 10_000,
                   partitions: int | None = None, rpm: float | None = None, presets: DataFrame | None = None) -> DataFrame:
    """Research a queue with a live provider in budgeted waves.

    ``queue`` holds requests (rcid, preset, priority, name, homepage_url,
    short_description) and ``queue_rank`` (1.. in research order).  Each wave
    is sized from the remaining budget and an upper estimate of the unit cost,
    called on the executors, its raw answers written at once (``calls-*``
    beside the log batches) and read back, then written to the log; only
    its total spend and a fatal flag reach the driver.  The cap can be
    overshot by at most one wave; a fatal answer stops the rest of its own
    task (those requests are logged as skipped and stay pending) and all later
    waves.  Answers are saved in a journal as they arrive, so neither a repeated task nor
    a run started again under the same ``run_id`` pays for them twice.
    ``provider(request) -> {"status", "error", "body"}`` returns a research
    response envelope as the body.  With ``presets`` the request also has its
    preset's ``model``, ``max_steps`` and ``supports_schema``.  A company may be queued
    under several presets; each attempt gets its own answer."""
    from scoutlake.operators.enrich import enrich

    first, total = queue.agg(F.min("queue_rank"), F.max("queue_rank")).first()
    spent, fatal, start, total = 0.0, False, first or 1, total or 0
    base = spark.createDataFrame([], schemas.RESEARCH_LOG)
    written_paths = []
    while start <= total and not fatal and (cap_usd is None or spent < cap_usd):
        size = wave_max if cap_usd is None else max(1, min(wave_max, int((cap_usd - spent) // unit_cost_max)))
        wave = queue.filter(F.col("queue_rank").between(start, start + size - 1))
        # The provider answers are written once, straight away, and read back:
        # every later step reads the copy, so no plan re-runs paid calls.
        asked = wave.withColumn("request_key", F.to_json(F.struct("rcid", "preset")))
        if presets is not None:
            asked = asked.join(presets.select("preset", "model", "max_steps", "supports_schema"), "preset", "left")
        answered = f"{log_dir}/calls-{run_id}-{uuid.uuid4().hex[:12]}"
        enrich(asked, remembered(provider, "request_key", f"{log_dir}/journal-{run_id}"), "request_key", partitions=partitions, rpm=rpm,
               stop_on=lambda o: o["status"] in responses.AUTH_STATUS).write.mode("errorifexists").parquet(answered)
        outcomes = spark.read.parquet(answered)
        calls = outcomes.select(
            F.from_json("request_key", "rcid long, preset string").alias("_key"), F.lit("research").alias("service"),
            F.col("status").alias("http_status"), "error", "duration_ms", "body",
            F.current_timestamp().alias("started_at"),
        ).select("_key.*", "*").drop("_key").join(wave.select("rcid", "preset", "queue_rank"), ["rcid", "preset"]).withColumn("call_id", F.col("queue_rank"))
        log = whole_log(spark, base, log_dir, schemas.RESEARCH_LOG)
        attempts_df = research_attempts(wave.drop("queue_rank"), calls.drop("queue_rank"), modes, run_id)
        ranked = attempts_df.join(wave.select("rcid", "preset", "queue_rank"), ["rcid", "preset"])
        rows = number_rows(ranked, next_seq(log), ["queue_rank"], bucket=F.floor(F.col("queue_rank") / F.lit(1 << 20)))
        batch = append_batch(spark, rows, log_dir, schemas.RESEARCH_LOG)
        totals = batch.agg(F.sum(F.coalesce("cost_usd", F.lit(0))).alias("c"), F.bool_or("fatal").alias("f")).first()
        spent += float(totals["c"] or 0)
        fatal = bool(totals["f"])
        written_paths.append(batch)
        start += size
    out = written_paths[0] if written_paths else base
    for b in written_paths[1:]:
        out = out.unionByName(b)
    return out
