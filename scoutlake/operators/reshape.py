"""Projections, defaults and one-row-per-finding reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scoutlake.functions.text import is_blank, null_to_empty, sanitize, strip_ws
from scoutlake.functions.timestamps import parse_iso, utc_label
from scoutlake.functions.urls import authority, probe_url, url_error
from scoutlake.operators.attempts import ok, search_ok

FINDING_FIELDS = ("finding_id", "AI_tool_used", "use_case", "business_function",
                  "evidence_description", "source_url", "source_type")

# Business functions an answer may name.
BUSINESS_FUNCTIONS = ("Engineering", "Marketing", "Product & Design", "HR", "Sales", "Operations",
                      "Customer Service", "Finance & Accounting", "Other")

# No-finding reasons of both answer vocabularies (research and tiered answers).
NO_FINDING_REASONS = ("limited_online_presence", "has_presence_no_evidence", "insufficient_information", "no_evidence")


def explode_findings(results: DataFrame, parent: Sequence[str] | None = None) -> DataFrame:
    """One row per finding with the parent columns repeated; an attempt without
    findings (null or empty) gives one row with null finding fields.

    ``finding_pos`` is the 1-based array position, 0 on the placeholder row.
    Finding ids are kept as stored."""
    parent = list(parent) if parent is not None else [c for c in results.columns if c != "findings"]
    exploded = results.select(*parent, F.posexplode_outer("findings").alias("_pos", "_f"))
    return exploded.select(
        *parent,
        F.coalesce(F.col("_pos") + 1, F.lit(0)).cast("int").alias("finding_pos"),
        *[F.col("_f")[c].alias(c) for c in FINDING_FIELDS],
    )


def explode_scored_findings(results: DataFrame) -> DataFrame:
    """Scored layout: findings numbered from 1 and adoption derived from their
    presence; an attempt without findings gives one row numbered 1 with adoption
    false and its reason (default 'no_evidence')."""
    e = results.select("seq", "no_finding_reason", F.posexplode_outer("findings").alias("_pos", "_f"))
    has = F.col("_pos").isNotNull()
    return e.select(
        "seq",
        F.when(has, F.col("_pos") + 1).otherwise(F.lit(1)).cast("int").alias("finding_number"),
        has.alias("adopted"),
        F.col("_f")["AI_tool_used"].alias("tool"),
        F.col("_f")["evidence_description"].alias("evidence"),
        F.lit(0.0).alias("confidence"),
        F.when(has, F.lit(None).cast(StringType()))
        .when(is_blank("no_finding_reason"), F.lit("no_evidence"))
        .otherwise(F.col("no_finding_reason"))
        .alias("reason"),
    )


def flatten_search_results(search_log: DataFrame, n: int = 5) -> DataFrame:
    """One row per attempt and hit slot 1..n: title, url and snippet of the
    i-th stored hit ('' past the end), and whether the slot is filled."""
    results = F.col("search.raw_response.results")
    slots = search_log.select("seq", results.alias("_r"), F.explode(F.sequence(F.lit(1), F.lit(n))).alias("slot"))
    hit = F.get(F.col("_r"), F.col("slot") - 1)
    return slots.select(
        "seq",
        F.col("slot").cast("int").alias("slot"),
        null_to_empty(hit["title"]).alias("title"),
        null_to_empty(hit["url"]).alias("url"),
        null_to_empty(hit["content"]).alias("snippet"),
        hit.isNotNull().alias("filled"),
    )


def search_answer():
    """The answer, else the raw payload's answer when it is null or empty, else ''."""
    a = F.col("search.answer")
    return F.when(a.isNotNull() & (a != ""), a).otherwise(F.coalesce(F.col("search.raw_response.answer"), F.lit("")))


def wide_search_rows(search_log: DataFrame, n: int = 5) -> DataFrame:
    """The wide search table: one row per attempt, the first n hits spread into
    numbered title/url/snippet columns, strings sanitized, nulls blank."""
    results = F.col("search.raw_response.results")
    wc = F.col("website_check")
    cols = [
        F.col("seq"), F.col("rcid"),
        sanitize(null_to_empty("name")).alias("name"),
        sanitize(null_to_empty("short_description")).alias("short_description"),
        sanitize(null_to_empty("homepage_url")).alias("homepage_url"),
        F.coalesce(wc["is_alive"], F.lit(False)).alias("website_alive"),
        wc["status_code"].alias("website_status_code"),
        sanitize(null_to_empty(wc["error"])).alias("website_error"),
        sanitize(null_to_empty(F.col("search.query"))).alias("search_query"),
        sanitize(search_answer()).alias("search_answer"),
        F.coalesce(F.col("search.result_count"), F.lit(0)).alias("search_result_count"),
        sanitize(null_to_empty(F.col("search.error"))).alias("search_error"),
    ]
    for i in range(1, n + 1):
        hit = F.get(results, i - 1)
        cols += [
            sanitize(null_to_empty(hit["title"])).alias(f"result_{i}_title"),
            sanitize(null_to_empty(hit["url"])).alias(f"result_{i}_url"),
            sanitize(null_to_empty(hit["content"])).alias(f"result_{i}_snippet"),
        ]
    cols.append(sanitize(null_to_empty("timestamp")).alias("timestamp"))
    return search_log.select(*cols)


def normalize_search_log(search_log: DataFrame) -> DataFrame:
    """Defaults for every nested field: '' for text, false for liveness, 0 for
    counts; ``result_count`` is the stored value, never recounted."""
    wc = F.col("website_check")
    s = F.col("search")
    results = F.col("search.raw_response.results")
    scores = F.filter(F.transform(results, lambda h: h["score"]), lambda x: x.isNotNull())
    return search_log.select(
        "seq",
        null_to_empty(wc["url"]).alias("url"),
        null_to_empty(wc["final_url"]).alias("final_url"),
        F.coalesce(wc["is_alive"], F.lit(False)).alias("is_alive"),
        wc["status_code"].alias("status_code"),
        null_to_empty(wc["error"]).alias("site_error"),
        null_to_empty(s["query"]).alias("query"),
        search_answer().alias("answer"),
        F.coalesce(s["result_count"], F.lit(0)).alias("result_count"),
        null_to_empty(s["error"]).alias("search_error"),
        F.greatest(F.size(results), F.lit(0)).cast("int").alias("hits"),
        F.coalesce(
            F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x) / F.nullif(F.size(scores), F.lit(0)),
            F.lit(0.0),
        ).alias("mean_score"),
    )


def usable_searches(search_log: DataFrame) -> DataFrame:
    """Attempts whose search succeeded, dead sites and zero hits included,
    repeats kept."""
    return search_log.filter(search_ok()).withColumn(
        "hits", F.greatest(F.size("search.raw_response.results"), F.lit(0)).cast("int")
    )


def normalize_results(results: DataFrame) -> DataFrame:
    """Production and experiment attempts in one layout with defaults.  Accepts
    either naming of key, name, priority and cost."""
    cols = set(results.columns)

    def first(*names):
        present = [F.col(n) for n in names if n in cols]
        return F.coalesce(*present) if len(present) > 1 else (present[0] if present else F.lit(None))

    return results.select(
        "seq",
        F.coalesce(first("rcid", "company_id").cast("long"), F.lit(0).cast("long")).alias("rcid"),
        first("company_name", "name").cast("string").alias("name"),
        F.when(is_empty_or_null(first("preset")), F.lit("unknown")).otherwise(first("preset")).alias("preset"),
        F.coalesce(first("priority", "research_priority_score").cast("int"), F.lit(0)).alias("priority"),
        F.coalesce(first("genai_adoption_found").cast("boolean"), F.lit(False)).alias("adopted"),
        F.greatest(F.size(first("findings")), F.lit(0)).cast("int").alias("findings"),
        first("cost_usd", "cost").cast("decimal(18,8)").alias("cost"),
        ok(first("error")).alias("ok"),
        F.when(first("run_id").isNull(), F.lit("experiment")).otherwise(F.lit("production")).alias("layout"),
    )


def is_empty_or_null(c):
    return c.isNull() | (c == "")


def distinct_tools(results: DataFrame) -> DataFrame:
    """For successful adopting attempts: distinct non-blank tool names in
    first-seen order (exact comparison), joined by ', '."""
    r = results.filter(ok("error") & F.coalesce(F.col("genai_adoption_found"), F.lit(False)))
    tools = F.array_distinct(
        F.filter(F.transform("findings", lambda f: f["AI_tool_used"]), lambda t: ~is_blank(t))
    )
    tools = F.coalesce(tools, F.array().cast("array<string>"))
    return r.select("seq", F.array_join(tools, ", ").alias("tools"), F.size(tools).cast("int").alias("n_tools"))


def audit_results(results: DataFrame) -> DataFrame:
    """One row per (attempt, broken answer rule) for successful attempts."""
    f = F.coalesce(F.col("findings"), F.array().cast(results.schema["findings"].dataType))
    n = F.size(f)
    adopted = F.col("genai_adoption_found")
    reason = F.col("no_finding_reason")
    ids_ok = F.forall(
        F.zip_with(f, F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda x, i: F.struct(x["finding_id"].alias("id"), i.alias("i"))),
        lambda p: p["id"].isNotNull() & (p["id"] == p["i"]),
    )
    rules = F.array_compact(F.array(
        F.when((n > 0) & ~ids_ok, F.lit("finding_ids")),
        F.when(F.exists(f, lambda x: is_blank(x["source_url"])), F.lit("source_url")),
        F.when(F.exists(f, lambda x: x["business_function"].isNull() | ~x["business_function"].isin(*BUSINESS_FUNCTIONS)),
               F.lit("business_function")),
        F.when(adopted.eqNullSafe(True) & (n == 0), F.lit("adopted_without_findings")),
        F.when(~F.coalesce(adopted, F.lit(False)) & (n > 0), F.lit("findings_without_adoption")),
        F.when(adopted.eqNullSafe(True) & ~is_blank(reason), F.lit("reason_when_adopted")),
        F.when(adopted.eqNullSafe(False) & is_blank(reason), F.lit("missing_reason")),
        F.when(~is_blank(reason) & ~reason.isin(*NO_FINDING_REASONS), F.lit("reason_vocabulary")),
        F.when(~F.col("findings_count").eqNullSafe(n), F.lit("count_mismatch")),
    ))
    return results.filter(ok("error")).select("seq", "rcid", F.explode(rules).alias("rule"))


def route_by_priority(scores: DataFrame, research_min: int = 3, high_min: int = 4) -> DataFrame:
    """Routing flags from the stored priority score (null stays null)."""
    s = F.col("research_priority_score")
    return scores.select("seq", "rcid", (s >= research_min).alias("should_deep_research"),
                         (s >= high_min).alias("is_high_priority"))


def sanitize_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Sanitize the given string columns (all string columns by default)."""
    cols = columns if columns is not None else [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    return df.withColumns({c: sanitize(c) for c in cols})


def normalize_urls(df: DataFrame, column: str = "homepage_url") -> DataFrame:
    """URL to probe and its error: blank URLs get 'No URL provided'."""
    return df.withColumns({"url": probe_url(column), "error": url_error(column)})


def flag_domain_redirects(probes: DataFrame) -> DataFrame:
    """Whether the final URL lies on another authority than the requested one
    ('www.' removed, port kept); false when either is blank."""
    u, fu = F.col("website_check.url"), F.col("website_check.final_url")
    flag = F.when(is_blank(u) | is_blank(fu), F.lit(False)).otherwise(authority(u) != authority(fu))
    return probes.select("seq", F.coalesce(flag, F.lit(False)).alias("is_redirect"))


def split_list(c):
    """Comma-joined text to an array of trimmed items; blank gives []."""
    return F.when(is_blank(c), F.array().cast("array<string>")).otherwise(
        F.transform(F.split(F.col(c), ",", -1), lambda x: strip_ws(x))
    )


def split_categories(companies: DataFrame) -> DataFrame:
    return companies.select("seq", split_list("category_list").alias("categories"),
                            split_list("category_groups_list").alias("category_groups"))


def normalize_timestamps(results: DataFrame, column: str = "timestamp", label_from: str = "preset") -> DataFrame:
    """UTC timestamp from any of the four text styles and a run label
    '<label>_yyyyMMdd_HHmmss'."""
    ts = parse_iso(column)
    return results.select("seq", ts.alias("ts"), F.concat(F.col(label_from), F.lit("_"), utc_label(ts)).alias("label"))
