"""Fixed schemas of the tables.  Tables are read with these, never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 8)
MONEY_SUM = DecimalType(28, 8)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


COMPANIES = _s(
    ("seq", LongType()),
    ("rcid", StringType()),
    ("org_uuid", StringType()),
    ("name", StringType()),
    ("cb_url", StringType()),
    ("homepage_url", StringType()),
    ("short_description", StringType()),
    ("category_list", StringType()),
    ("category_groups_list", StringType()),
    ("created_date", StringType()),
    ("founded_date", StringType()),
    ("description", StringType()),
)

HIT = _s(("title", StringType()), ("url", StringType()), ("content", StringType()), ("score", DoubleType()))

WEBSITE_CHECK = _s(
    ("url", StringType()),
    ("is_alive", BooleanType()),
    ("status_code", IntegerType()),
    ("final_url", StringType()),
    ("error", StringType()),
)

SEARCH = _s(
    ("query", StringType()),
    ("answer", StringType()),
    ("result_count", IntegerType()),
    ("raw_response", _s(("answer", StringType()), ("results", ArrayType(HIT)))),
    ("error", StringType()),
)

SEARCH_LOG = _s(
    ("seq", LongType()),
    ("rcid", LongType()),
    ("name", StringType()),
    ("short_description", StringType()),
    ("description", StringType()),
    ("homepage_url", StringType()),
    ("website_check", WEBSITE_CHECK),
    ("search", SEARCH),
    ("timestamp", StringType()),
)

SCORE_LOG = _s(
    ("seq", LongType()),
    ("tag", StringType()),
    ("rcid", LongType()),
    ("name", StringType()),
    ("online_presence_score", IntegerType()),
    ("research_priority_score", IntegerType()),
    ("reasoning", StringType()),
    ("error", StringType()),
)

FINDING = _s(
    ("finding_id", IntegerType()),
    ("AI_tool_used", StringType()),
    ("use_case", StringType()),
    ("business_function", StringType()),
    ("evidence_description", StringType()),
    ("source_url", StringType()),
    ("source_type", StringType()),
)

RESEARCH_LOG = _s(
    ("seq", LongType()),
    ("rcid", LongType()),
    ("company_name", StringType()),
    ("homepage_url", StringType()),
    ("short_description", StringType()),
    ("preset", StringType()),
    ("priority", IntegerType()),
    ("run_id", StringType()),
    ("genai_adoption_found", BooleanType()),
    ("findings_count", IntegerType()),
    ("findings", ArrayType(FINDING)),
    ("no_finding_reason", StringType()),
    ("no_finding_analysis", StringType()),
    ("cost_usd", MONEY),
    ("input_tokens", LongType()),
    ("output_tokens", LongType()),
    ("total_tokens", LongType()),
    ("search_results_count", IntegerType()),
    ("response_id", StringType()),
    ("model_used", StringType()),
    ("response_status", StringType()),
    ("citations", ArrayType(StringType())),
    ("error", StringType()),
    ("fatal", BooleanType()),
    ("raw_content_preview", StringType()),
    ("duration_seconds", DoubleType()),
    ("timestamp", StringType()),
)

PROVIDER_CALLS = _s(
    ("call_id", LongType()),
    ("rcid", LongType()),
    ("service", StringType()),
    ("preset", StringType()),
    ("attempt", IntegerType()),
    ("started_at", TimestampType()),
    ("duration_ms", LongType()),
    ("http_status", IntegerType()),
    ("error", StringType()),
    ("body", StringType()),
)

RUN_PARAMS = _s(
    ("run_id", StringType()),
    ("mode", StringType()),
    ("preset", StringType()),
    ("priorities", ArrayType(IntegerType())),
    ("per_priority", IntegerType()),
    ("cap_usd", MONEY),
    ("sample_seed", IntegerType()),
    ("concurrency", IntegerType()),
    ("dry_run", BooleanType()),
    ("started_at", TimestampType()),
)

PRESETS = _s(
    ("preset", StringType()),
    ("model", StringType()),
    ("supports_schema", BooleanType()),
    ("extraction", StringType()),
    ("max_steps", IntegerType()),
    ("unit_cost_usd", MONEY),
    ("next_tier", StringType()),
)

PROMPT_TEMPLATES = _s(("template_id", StringType()), ("stage", StringType()), ("body", StringType()))

TIER_QUEUE = _s(
    ("queue_id", LongType()),
    ("run_id", StringType()),
    ("rcid", LongType()),
    ("queued_at", TimestampType()),
)

TIER_CALLS = _s(
    ("call_id", LongType()),
    ("run_id", StringType()),
    ("rcid", LongType()),
    ("preset", StringType()),
    ("attempt", IntegerType()),
    ("started_at", TimestampType()),
    ("duration_ms", LongType()),
    ("http_status", IntegerType()),
    ("error", StringType()),
    ("cost_usd", MONEY),
    ("body", StringType()),
)

TABLES = {
    "companies": COMPANIES,
    "search_log": SEARCH_LOG,
    "score_log": SCORE_LOG,
    "research_log": RESEARCH_LOG,
    "provider_calls": PROVIDER_CALLS,
    "run_params": RUN_PARAMS,
    "presets": PRESETS,
    "prompt_templates": PROMPT_TEMPLATES,
    "tier_queue": TIER_QUEUE,
    "tier_calls": TIER_CALLS,
}
