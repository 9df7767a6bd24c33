"""Jobs over single logs and the company list: selection, reshaping, checks
and reports.  Each returns the columns its report defines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.functions.templates import template_body
from scoutlake.operators import attempts, ordered, reports, requests, reshape, responses, selection
from scoutlake.operators.enrich import probe_sites as _probe_sites
from scoutlake.operators.enrich import latest_calls, replay
from scoutlake.plans.common import load
from scoutlake.plans.research import tier_chain
from scoutlake.sources.companies import typed_companies

# ---------------------------------------------------------------- attempts


def best_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One research attempt per company and preset: the latest success, else
    the latest failure."""
    log = load(spark, tables_dir, "research_log")
    b = attempts.best_attempt(log.select("rcid", "preset", "seq", "priority", "run_id", "genai_adoption_found",
                                         "findings_count", "cost_usd", "error"))
    return b.select("rcid", "preset", "seq", "first_seq", "ok", "priority", "run_id", "genai_adoption_found",
                    "findings_count", "cost_usd", "error")


def last_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last score row per company and tag, failures included."""
    s = load(spark, tables_dir, "score_log").select("rcid", "tag", "seq", "research_priority_score", "error")
    return attempts.last_per_key(s, ["rcid", "tag"]).select("rcid", "tag", "seq", "research_priority_score", "error")


def key_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per searched key: ever succeeded, ever failed, attempts."""
    return attempts.key_status(load(spark, tables_dir, "search_log"))


def pending_work(spark: SparkSession, tables_dir: str, retry_errors: bool = False) -> DataFrame:
    """Company keys without a search attempt (or, with retry, without a
    successful one): the resume set of the search pass."""
    companies, log = load(spark, tables_dir, "companies", "search_log")
    inputs = companies.select(selection.digits_key("rcid").alias("rcid")).filter(F.col("rcid").isNotNull()).distinct()
    return attempts.pending_work(inputs, log, success=attempts.search_error_empty(), retry_errors=retry_errors)


def _candidates(spark, tables_dir):
    scores, companies = load(spark, tables_dir, "score_log", "companies")
    return selection.select_candidates(scores, companies)


def pending_by_preset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate and preset pairs without a successful research attempt."""
    log, presets = load(spark, tables_dir, "research_log", "presets")
    return attempts.pending_by_preset(_candidates(spark, tables_dir), presets, log)


def select_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose last qualifying score (>= 4) reaches the threshold."""
    return _candidates(spark, tables_dir).select("rcid", "name", "research_priority_score", "online_presence_score",
                                                 "homepage_url")


def orphan_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying scored keys without company metadata."""
    scores, companies = load(spark, tables_dir, "score_log", "companies")
    return selection.orphan_scores(scores, companies)


def candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct qualifying companies per priority, before the metadata join."""
    return selection.candidate_counts(load(spark, tables_dir, "score_log"))


def stratified_sample(spark: SparkSession, tables_dir: str, n: int = 50, seed: int = 2026) -> DataFrame:
    """A repeatable sample of min(n, size) candidates per priority 5 and 4."""
    s = selection.stratified_sample(_candidates(spark, tables_dir), n=n, priorities=(5, 4), seed=seed)
    return s.select("rcid", F.col("research_priority_score").alias("priority"), "sample_rank")


def order_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The research queue: priority descending, key ascending, with a preview
    flag for the first ten per priority."""
    q = selection.order_queue(_candidates(spark, tables_dir))
    return q.select("rcid", "priority", "queue_rank", "rank_in_priority", "in_preview")


def target_ids_for(spark: SparkSession, tables_dir: str, ids: DataFrame) -> DataFrame:
    """Restrict a run to the listed keys; unlisted candidates are dropped and
    listed non-candidates are reported with matched false."""
    return selection.target_ids(_candidates(spark, tables_dir), ids)


def experiment_grid(spark: SparkSession, tables_dir: str, n: int = 25, seed: int = 2026) -> DataFrame:
    """Every sampled company paired with every research preset (tiered presets
    excluded)."""
    presets = load(spark, tables_dir, "presets")
    research = presets.filter(F.col("next_tier").isNull() & ~F.col("preset").startswith("tier-"))
    sample = selection.stratified_sample(_candidates(spark, tables_dir), n=n, priorities=(4, 5), seed=seed)
    grid = attempts.with_each_preset(sample.select("rcid", F.col("research_priority_score").alias("priority")),
                                     attempts.preset_names(research))
    return grid.select("rcid", "preset", "priority")


def union_of(logs: list[DataFrame]) -> DataFrame:
    """Result sets concatenated in argument order with their combined position."""
    return attempts.union_logs(*logs).select("union_pos", "seq", "tag")


# ---------------------------------------------------------------- companies


def read_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company list with a fixed schema, the key as an integer and empty
    fields as null."""
    return typed_companies(load(spark, tables_dir, "companies"))


def validate_companies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validity and reasons per company line.  With ``out_dir`` writes the
    valid lines and a rejects table (line, key, name, reason)."""
    v = selection.validate_companies(load(spark, tables_dir, "companies"))
    if out_dir:
        v.filter("valid").drop("valid", "reasons").write.mode("overwrite").parquet(f"{out_dir}/valid_companies")
        v.filter(~F.col("valid")).select("seq", "rcid", "name", "reasons").write.mode("overwrite").parquet(
            f"{out_dir}/rejected_companies")
    return v.select("seq", "rcid", "name_clean", "valid", "reasons")


def find_companies(spark: SparkSession, tables_dir: str, pattern: str = "labs", rcid: str | None = None) -> DataFrame:
    """Valid companies by a case-insensitive name pattern, or the first by key."""
    return selection.find_companies(load(spark, tables_dir, "companies"), pattern=pattern, rcid=rcid)


def slice_rows(spark: SparkSession, tables_dir: str, offset: int = 100, limit: int | None = 500) -> DataFrame:
    """Company lines by position, then validated."""
    return selection.slice_rows(load(spark, tables_dir, "companies"), offset=offset, limit=limit)


def random_sample(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """n seeded company lines, invalid ones dropped."""
    return selection.random_sample(load(spark, tables_dir, "companies"), n=n, seed=seed)


def sanitize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company text with typographic characters made plain."""
    c = load(spark, tables_dir, "companies").select("seq", "name", "short_description", "description")
    return reshape.sanitize_columns(c, ["name", "short_description", "description"])


def normalize_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homepage URLs prepared for probing."""
    c = load(spark, tables_dir, "companies").select("seq", "homepage_url")
    return reshape.normalize_urls(c).select("seq", "url", "error")


def split_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category lists as arrays of trimmed items."""
    return reshape.split_categories(load(spark, tables_dir, "companies"))


def assign_batches(spark: SparkSession, tables_dir: str, size: int = 200) -> DataFrame:
    """Request batches of a fixed size over company lines in order."""
    return ordered.assign_batches(load(spark, tables_dir, "companies").select("seq"), size=size)


def build_search_requests(spark: SparkSession, tables_dir: str, template_id: str = "search_v1") -> DataFrame:
    """One search request per valid company."""
    companies, templates = load(spark, tables_dir, "companies", "prompt_templates")
    return requests.build_search_requests(selection.valid_company_keys(companies, []), template_body(templates, template_id))


def render_prompts(spark: SparkSession, tables_dir: str, template_id: str = "research_v1") -> DataFrame:
    """The research prompt of each candidate."""
    templates = load(spark, tables_dir, "prompt_templates")
    return requests.render_prompts(_candidates(spark, tables_dir), template_body(templates, template_id))


def build_tier_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quick, deeper and full tier prompts for every valid company.

    Each tier builds on the recorded answer of the tier before it: the deeper
    prompt lists the findings of the company's latest quick answer as signals,
    with that answer's escalation reason, and the full prompt lists the
    findings of the latest deeper answer.  Missing parts get fallbacks."""
    companies, templates, calls, presets = load(spark, tables_dir, "companies", "prompt_templates", "provider_calls", "presets")
    bodies = {r["template_id"]: r["body"] for r in templates.filter(F.col("stage") == "tier").collect()}
    base = selection.valid_company_keys(companies, ["name", "homepage_url", "short_description"])
    base = base.withColumn("_k", F.col("rcid").try_cast("long"))
    chain = [p for p, _ in tier_chain(presets)]
    answers = responses.parse_tier_responses(latest_calls(calls, "tier", by_preset=True)).select(
        F.col("rcid").alias("_k"), "preset", responses.finding_notes(F.col("answer_json")).alias("_notes"),
        "escalation_reason")
    if chain:
        quick = answers.filter(F.col("preset") == chain[0]).select("_k", F.col("_notes").alias("signals"), "escalation_reason")
        base = base.join(quick, "_k", "left")
    if len(chain) > 1:
        deeper = answers.filter(F.col("preset") == chain[1]).select("_k", F.col("_notes").alias("previous_findings"))
        base = base.join(deeper, "_k", "left")
    return requests.build_tier_prompts(base.drop("_k"), bodies)


def probe_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homepage probes of valid companies from recorded site calls."""
    companies, calls = load(spark, tables_dir, "companies", "provider_calls")
    return _probe_sites(selection.valid_company_keys(companies, ["homepage_url"]), calls)


# ---------------------------------------------------------------- search log


def usable_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful search attempts with their hit counts."""
    return reshape.usable_searches(load(spark, tables_dir, "search_log")).select("seq", "rcid", "hits")


def normalize_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search attempts with every nested field defaulted."""
    return reshape.normalize_search_log(load(spark, tables_dir, "search_log"))


def flatten_search_results(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n hits of each attempt as numbered slots."""
    return reshape.flatten_search_results(load(spark, tables_dir, "search_log"), n=n)


def flag_domain_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probes whose final URL is on another domain."""
    return reshape.flag_domain_redirects(load(spark, tables_dir, "search_log"))


def build_scoring_prompts(spark: SparkSession, tables_dir: str, template_id: str = "score_v1") -> DataFrame:
    """The scoring prompt of each search attempt."""
    log, templates = load(spark, tables_dir, "search_log", "prompt_templates")
    return requests.build_scoring_prompts(log, template_body(templates, template_id))


# ---------------------------------------------------------------- score log


def route_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deep-research and high-priority flags per score row."""
    return reshape.route_by_priority(load(spark, tables_dir, "score_log"))


def enrich_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score row with company metadata ('' when unmatched)."""
    scores, companies = load(spark, tables_dir, "score_log", "companies")
    meta = selection.company_keys(
        companies, ["short_description", "category_list", "category_groups_list", "homepage_url", "founded_date"]
    ).drop("seq").withColumn("matched", F.lit(True))
    j = scores.select("seq", "rcid", "name").join(meta, "rcid", "left")
    blank = ["short_description", "category_list", "category_groups_list", "homepage_url", "founded_date"]
    return j.select("seq", "rcid", "name", F.coalesce("matched", F.lit(False)).alias("matched"),
                    *[F.coalesce(c, F.lit("")).alias(c) for c in blank])


def score_distribution(spark: SparkSession, tables_dir: str, tag: str = "v1") -> DataFrame:
    """Count and share per priority score 5..0 for one tag."""
    return reports.score_distribution(load(spark, tables_dir, "score_log"), tag=tag)


# ---------------------------------------------------------------- research log


def explode_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per finding of every attempt."""
    log = load(spark, tables_dir, "research_log").select("seq", "rcid", "preset", "findings")
    e = reshape.explode_findings(log, parent=["seq", "rcid", "preset"])
    return e.select("seq", "finding_pos", "rcid", "preset", "finding_id", "AI_tool_used", "business_function", "source_url")


def explode_scored_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings numbered from one in the scored layout."""
    return reshape.explode_scored_findings(load(spark, tables_dir, "research_log"))


def distinct_tools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tools per successful adopting attempt."""
    return reshape.distinct_tools(load(spark, tables_dir, "research_log"))


def audit_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken answer rules per successful attempt."""
    return reshape.audit_results(load(spark, tables_dir, "research_log"))


def normalize_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts of both layouts in one layout with defaults."""
    return reshape.normalize_results(load(spark, tables_dir, "research_log"))


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt timestamps in UTC with run labels."""
    return reshape.normalize_timestamps(load(spark, tables_dir, "research_log"))


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts of the most recently started run that wrote any."""
    log, params = load(spark, tables_dir, "research_log", "run_params")
    runs = log.select("run_id").filter(F.col("run_id").isNotNull()).distinct()
    started = params.select("run_id", "started_at").join(runs, "run_id", "left_semi")
    latest = started.agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id")).filter(F.col("run_id").isNotNull())
    return log.join(F.broadcast(latest), "run_id", "left_semi").select("seq", "run_id", "rcid", "preset")


# Group statistics file: 15 columns in this order.
GROUP_STATS_LAYOUT = ["group", "count", "errors", "error_rate", "adoption_found", "adoption_rate", "total_findings",
                      "avg_findings", "cost_avg", "cost_median", "cost_min", "cost_max", "cost_stdev", "cost_total",
                      "duration_avg"]


def results_analysis(spark: SparkSession, tables_dir: str, out_dir: str | None = None, review_n: int = 10) -> DataFrame:
    """Statistics overall, per preset and per preset and priority.  With
    ``out_dir`` also writes the group table as a header CSV, the budget
    projection per preset and the sample findings for review."""
    from scoutlake.sources.logs import export_csv

    log = load(spark, tables_dir, "research_log")
    stats = reports.result_stats(log)
    if out_dir:
        export_csv(stats, f"{out_dir}/group_stats", GROUP_STATS_LAYOUT, single_file=True)
        proj = reports.budget_projection(log)
        export_csv(proj, f"{out_dir}/budget_projection", proj.columns, single_file=True)
        review = reports.review_sample(log, n=review_n)
        export_csv(review, f"{out_dir}/review_sample", review.columns, single_file=True)
    return stats


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run report per priority and overall."""
    return reports.run_summary(load(spark, tables_dir, "research_log"))


def experiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset and priority plus a grand total."""
    return reports.experiment_summary(load(spark, tables_dir, "research_log"))


def budget_projection(spark: SparkSession, tables_dir: str, budget: float = 4000, n5: int = 4400, n4: int = 5000) -> DataFrame:
    """How many companies a budget covers per preset."""
    return reports.budget_projection(load(spark, tables_dir, "research_log"), budget=budget, n5=n5, n4=n4)


def review_sample(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Examples for human review."""
    return reports.review_sample(load(spark, tables_dir, "research_log"), n=n)


def tool_usage_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tool mentions per business function over best attempts."""
    return reports.tool_usage_by_function(load(spark, tables_dir, "research_log"))


def run_manifest(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    """One row per run with parameters and attempt totals.  With ``runs_dir``
    appends the rows to that small run table and returns them read back."""
    log, params = load(spark, tables_dir, "research_log", "run_params")
    manifest = reports.run_manifest(log, params)
    if runs_dir:
        import uuid

        path = f"{runs_dir}/batch-{uuid.uuid4().hex[:16]}"
        manifest.coalesce(1).write.parquet(path)
        return spark.read.parquet(path)
    return manifest


def budget_cutoff(spark: SparkSession, tables_dir: str, count_failed_cost: bool = False) -> DataFrame:
    """Attempts admitted per run before the cap or a fatal error."""
    log, params = load(spark, tables_dir, "research_log", "run_params")
    return ordered.budget_cutoff(log, params, count_failed_cost=count_failed_cost)


def running_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress after each attempt of a run."""
    return ordered.running_progress(load(spark, tables_dir, "research_log"))


def work_plan(spark: SparkSession, tables_dir: str, preset: str = "deep", n: int = 50, seed: int = 2026) -> DataFrame:
    """Dry run for one preset: sampled, done, remaining and estimated cost."""
    log, presets = load(spark, tables_dir, "research_log", "presets")
    sample = selection.stratified_sample(_candidates(spark, tables_dir), n=n, priorities=(5, 4), seed=seed)
    unit = presets.filter(F.col("preset") == preset).select("unit_cost_usd").limit(1).collect()
    unit_cost = F.lit(unit[0]["unit_cost_usd"] if unit else 0).cast("decimal(18,8)")
    return reports.work_plan(sample, log, preset, unit_cost)


def screening_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct companies at each step from listing to adoption."""
    companies, search, scores, log = load(spark, tables_dir, "companies", "search_log", "score_log", "research_log")
    from scoutlake.operators.attempts import ok

    stages = [
        ("listed", companies.select(selection.digits_key("rcid").alias("rcid")).filter(F.col("rcid").isNotNull())),
        ("searched", search.filter(attempts.search_error_empty()).select("rcid")),
        ("scored", scores.filter(ok("error")).select("rcid")),
        ("candidate", selection.select_candidates(scores, companies).select("rcid")),
        ("researched", log.filter(ok("error")).select("rcid")),
        ("adopter", log.filter(ok("error") & F.col("genai_adoption_found").eqNullSafe(True)).select("rcid")),
    ]
    parts = [df.agg(F.count_distinct("rcid").alias("companies")).select(
        F.lit(name).alias("stage"), F.lit(i + 1).alias("stage_order"), "companies") for i, (name, df) in enumerate(stages)]
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    from pyspark.sql import Window

    listed = F.max(F.when(F.col("stage") == "listed", F.col("companies"))).over(Window.partitionBy())
    return allr.select("stage", "stage_order", "companies", reports._ratio(F.col("companies") * 100, listed).alias("pct_of_listed"))


# ---------------------------------------------------------------- provider calls


def parse_search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded search responses as typed hits."""
    return responses.parse_search_responses(load(spark, tables_dir, "provider_calls")).select(
        "call_id", "failed", "result_count", "answer", "hits", "raw")


def parse_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded scoring responses as two integer scores."""
    return responses.parse_scores(load(spark, tables_dir, "provider_calls")).select(
        "call_id", "online_presence_score", "research_priority_score", "reasoning", "failed")


def parse_research_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded research responses with the preset's extraction mode."""
    calls, presets = load(spark, tables_dir, "provider_calls", "presets")
    r = responses.parse_research_responses(calls, responses.extraction_modes(presets))
    return r.select("call_id", "response_id", "input_tokens", "output_tokens", "cost", "citations", "error_kind",
                    "preview", "findings_count", "adopted")


def parse_tier_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded tier responses."""
    r = responses.parse_tier_responses(load(spark, tables_dir, "provider_calls"))
    return r.select("call_id", "parse_ok", "n_findings", "max_confidence", "escalate", "citation_urls", "total_tokens")


def evidence_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive evidence and top confidence per tiered answer."""
    return responses.evidence_flags(load(spark, tables_dir, "provider_calls"))


def classify_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site probes labelled alive or dead with short error names."""
    return responses.classify_probes(load(spark, tables_dir, "provider_calls")).select("call_id", "alive", "status_code", "error")


def classify_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed calls labelled with kind, delay and fatality."""
    return responses.classify_failures(load(spark, tables_dir, "provider_calls"))


def rate_audit(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """Trailing-minute call counts and gaps per service."""
    return ordered.rate_audit(load(spark, tables_dir, "provider_calls"), limit=limit)


def extract_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON objects recovered from research answer texts in three modes."""
    from scoutlake.functions import jsonx

    calls = load(spark, tables_dir, "provider_calls").filter(F.col("service") == "research")
    text = F.get_json_object(F.col("body"), "$.output_text")
    t = calls.filter(jsonx.is_json_object(F.col("body"))).select("call_id", text.alias("text")).filter(F.col("text").isNotNull())
    x = jsonx.with_extracts(t, F.col("text"), {m: f"_{m}" for m in jsonx.MODES})
    per_mode = F.array(*[F.struct(F.lit(m).alias("mode"), F.col(f"_{m}").alias("extracted")) for m in jsonx.MODES])
    return x.select("call_id", F.explode(per_mode).alias("m")).select(
        "call_id", "m.mode", F.col("m.extracted").isNotNull().alias("ok"), "m.extracted")


def enrich_replay(spark: SparkSession, tables_dir: str, service: str = "research", preset: str = "deep") -> DataFrame:
    """Each candidate's research request answered from recorded calls."""
    calls = load(spark, tables_dir, "provider_calls")
    r = replay(_candidates(spark, tables_dir).select("rcid"), calls, service, preset=preset)
    return r.select("rcid", "status", "error", "duration_ms", "has_body")
