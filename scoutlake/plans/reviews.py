"""Jobs that review the company list, the recorded calls and the verdicts:
duplicate companies, adoption by industry, agreement of presets, provider
limits, answer shapes, and the requests still to be sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlake.functions import jsonx
from scoutlake.functions.text import digits_key, strip_ws
from scoutlake.operators import attempts, ordered, responses, selection
from scoutlake.operators.components import components
from scoutlake.operators.reshape import split_list
from scoutlake.plans.analytics import pending_by_preset, render_prompts
from scoutlake.plans.common import load

# Calls a provider allows per minute, and calls per second (evenly spaced).
PER_MINUTE = {"search": 950, "score": 28500, "research": 150, "tier": 60}
PER_SECOND = {"research": 3}

JSON_ONLY = "Answer with one JSON object only, without a code fence and without any text before or after it."


def homepage_host(url: str) -> Column:
    """Lower-case host of a homepage address without scheme and 'www.'; null
    when there is none."""
    address = F.regexp_replace(F.lower(strip_ws(url)), "^https?://", "")
    host = F.regexp_replace(F.regexp_extract(address, "^[^/:?#]*", 0), r"^www\.", "")
    return F.when(host.contains("."), host)


def duplicate_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company keys that stand for one business: keys whose lines share a homepage
    host, a registry URL or an organisation id, directly or through other keys.

    Every value links its keys to the smallest of them, so a value shared by
    very many keys gives one link per key rather than one per pair."""
    values = {"host": homepage_host("homepage_url"), "registry": F.lower(strip_ws("cb_url")),
              "organisation": F.lower(strip_ws("org_uuid"))}
    lines = load(spark, tables_dir, "companies").select(digits_key("rcid").alias("rcid"), F.explode(
        F.create_map(*[c for kind, value in values.items() for c in (F.lit(kind), value)])).alias("kind", "value"))
    held = lines.filter("rcid is not null and value <> ''").distinct()
    first = held.groupBy("kind", "value").agg(F.min("rcid").alias("first"))
    links = held.join(first, ["kind", "value"]).select("rcid", "first")
    groups = components(links).select(F.col("node").alias("rcid"), F.col("component").alias("group_id")).distinct()
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("rcid", "group_id", "group_size")


def _successes(log: DataFrame) -> DataFrame:
    """The best attempt per company and preset where it succeeded, with its
    number of findings."""
    narrow = log.select("rcid", "preset", "seq", "error", "cost_usd",
                        F.coalesce("genai_adoption_found", F.lit(False)).alias("adopted"),
                        F.coalesce(F.array_size("findings"), F.lit(0)).cast("long").alias("n_findings"))
    return attempts.best_attempt(narrow).filter("ok")


def industry_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category group: listed companies, those researched, those that adopted,
    and their findings.  A company counts fully in each of its groups, or under
    'Unknown' without any."""
    companies, log = load(spark, tables_dir, "companies", "research_log")
    groups = F.array_distinct(F.filter(split_list("category_groups_list"), lambda g: g != ""))
    listed = selection.company_keys(companies, ["category_groups_list"]).select("rcid", F.explode(
        F.when(F.size(F.coalesce(groups, F.array().cast("array<string>"))) > 0, groups).otherwise(
            F.array(F.lit("Unknown")))).alias("industry"))
    verdicts = _successes(log).groupBy("rcid").agg(
        F.bool_or("adopted").alias("adopted"), F.sum("n_findings").alias("n_findings"))
    return listed.join(verdicts, "rcid", "left").groupBy("industry").agg(
        F.count("*").alias("listed"), F.count("adopted").alias("researched"), F.count_if("adopted").alias("adopters"),
        F.coalesce(F.sum("n_findings"), F.lit(0)).alias("findings"),
    ).withColumn("adoption_rate", F.coalesce(F.try_divide("adopters", "researched"), F.lit(0.0)))


def preset_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of presets: companies both researched successfully, how their
    verdicts agree, and what each found and cost there.

    Attempts are reduced to one per company and preset first, so a company
    meets itself at most once per pair of presets."""
    best = _successes(load(spark, tables_dir, "research_log")).select("rcid", "preset", "adopted", "n_findings", "cost_usd")
    a = best.select("rcid", *[F.col(c).alias(f"{c}_a") for c in best.columns[1:]])
    b = best.select("rcid", *[F.col(c).alias(f"{c}_b") for c in best.columns[1:]])

    def cost(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,8)")

    pairs = a.join(b, "rcid").filter("preset_a < preset_b").groupBy("preset_a", "preset_b").agg(
        F.count("*").alias("companies"),
        F.count_if(F.expr("adopted_a and adopted_b")).alias("both_adopt"),
        F.count_if(F.expr("adopted_a and not adopted_b")).alias("only_a"),
        F.count_if(F.expr("adopted_b and not adopted_a")).alias("only_b"),
        F.count_if(F.expr("not adopted_a and not adopted_b")).alias("none_adopt"),
        F.sum("n_findings_a").alias("findings_a"), F.sum("n_findings_b").alias("findings_b"),
        cost("cost_usd_a").alias("cost_a"), cost("cost_usd_b").alias("cost_b"))
    return pairs.select("preset_a", "preset_b", "companies", "both_adopt", "only_a", "only_b", "none_adopt",
                        F.expr("(both_adopt + none_adopt) / companies").alias("agreement"),
                        "findings_a", "findings_b", "cost_a", "cost_b")


def _limit(limits: dict[str, int]) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), F.col("service"))


def rate_limit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service: calls, the most within any trailing minute, calls made beyond
    the limit per minute, and calls that followed the one before too closely for
    the limit per second.  A limit that a service lacks gives null."""
    audit = ordered.rate_audit(load(spark, tables_dir, "provider_calls"))
    per_minute, per_second = _limit(PER_MINUTE), _limit(PER_SECOND)
    judged = audit.select("service", "in_window", (F.col("in_window") > per_minute).cast("long").alias("over"),
                          F.when(per_second.isNotNull(), F.coalesce(F.col("gap_s") * per_second < 1, F.lit(False)))
                          .cast("long").alias("close"))
    return judged.groupBy("service").agg(
        F.count("*").alias("calls"), F.max("in_window").cast("long").alias("peak_minute"),
        F.sum("over").alias("over_minute"), F.sum("close").alias("too_close"))


def build_research_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests for every candidate and research preset without a successful
    attempt: prompt, model, step limit, and either the answer schema or, for
    models that take none, an instruction to answer in JSON."""
    presets = load(spark, tables_dir, "presets").filter(~F.col("preset").startswith("tier-")).select(
        "preset", "model", "max_steps", F.coalesce("supports_schema", F.lit(False)).alias("with_schema"))
    open_pairs = pending_by_preset(spark, tables_dir)
    return open_pairs.join(presets, "preset").join(render_prompts(spark, tables_dir), "rcid").select(
        "rcid", "preset", "model", "max_steps", "with_schema",
        F.when(~F.col("with_schema"), F.lit(JSON_ONLY)).alias("instructions"), "prompt")


# ------------------------------------------------------------------ answer shapes

RESEARCH_SHAPE = {"company_id": "integer", "company_name": "string", "genai_adoption_found": "boolean",
                  "findings": "objects", "no_finding_reason": "string or null"}
FINDING_SHAPE = {"finding_id": "integer", "AI_tool_used": "string", "use_case": "string", "business_function": "string",
                 "evidence_description": "string", "source_url": "string", "source_type": "string"}
SCORE_RANGES = {"online_presence_score": (1, 10), "research_priority_score": (0, 5)}
VIOLATIONS = "array<struct<field:string, rule:string>>"


def _number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return F.when(kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE", "FLOAT"), F.try_variant_get(v, "$", "double"))


def _has_type(v: Column, kind: str) -> Column:
    name = F.schema_of_variant(v)
    if kind == "integer":
        return F.coalesce(_number(v) % 1 == 0, F.lit(False))
    if kind == "objects":
        items = F.try_variant_get(v, "$", "array<variant>")
        return name.startswith("ARRAY") & F.forall(items, lambda x: F.schema_of_variant(x).startswith("OBJECT"))
    if kind == "string or null":
        return name.isin("STRING", "VOID")
    return name == kind.upper()


def _broken(field: str, rule: str, when: Column) -> Column:
    """The violation where ``when`` holds, else null."""
    return F.when(when, F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule")))


def _exact_shape(obj: Column, shape: dict[str, str], prefix: str = "") -> Column:
    """Violations of an object that must have exactly the keys of ``shape``."""
    found = []
    for key, kind in shape.items():
        v = F.try_variant_get(obj, f"$.{key}", "variant")
        found += [_broken(prefix + key, "missing", v.isNull()), _broken(prefix + key, "type", v.isNotNull() & ~_has_type(v, kind))]
    keys = F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))
    extra = F.transform(F.filter(keys, lambda k: ~k.isin(*shape)),
                        lambda k: F.struct(F.concat(F.lit(prefix), k).alias("field"), F.lit("extra").alias("rule")))
    return F.concat(F.array(*found), F.coalesce(extra, F.array().cast(VIOLATIONS)))


def _findings(obj: Column) -> Column:
    """The findings that are objects (none when the field isn't an array)."""
    items = F.coalesce(F.try_variant_get(obj, "$.findings", "array<variant>"), F.array().cast("array<variant>"))
    return F.filter(items, lambda x: F.schema_of_variant(x).startswith("OBJECT"))


def answer_violations(calls: DataFrame, modes: dict[str, str]) -> DataFrame:
    """One row per call, field and rule broken by the answer of a research, score or
    tier call: 'missing', 'extra', 'type' or 'range'.  Calls without a readable
    answer have none.  Fields of findings are named 'findings.<key>'."""
    research = responses.parse_research_responses(calls, modes).select(
        "call_id", F.lit("research").alias("service"), F.col("answer_json").alias("answer"))
    tier = responses.parse_tier_responses(calls).select("call_id", F.lit("tier"), "answer_json")
    content = responses.chat_content()
    score = calls.filter(F.col("service") == "score").filter(jsonx.is_json_object("body")).select(
        "call_id", F.lit("score"), content.alias("answer")).filter(jsonx.is_json_object("answer"))
    answers = research.union(tier).union(score).select("call_id", "service", F.try_parse_json("answer").alias("v"))

    v = F.col("v")
    of_research = F.concat(_exact_shape(v, RESEARCH_SHAPE), F.flatten(F.transform(
        _findings(v), lambda f: _exact_shape(f, FINDING_SHAPE, "findings."))))
    of_score = []
    for key, (least, most) in SCORE_RANGES.items():
        x = F.try_variant_get(v, f"$.{key}", "variant")
        whole = _has_type(x, "integer")
        of_score += [_broken(key, "missing", x.isNull()), _broken(key, "type", x.isNotNull() & ~whole),
                     _broken(key, "range", whole & ~_number(x).between(least, most))]

    def confidence(f: Column) -> Column:
        x = F.try_variant_get(f, "$.confidence", "variant")
        return F.array(_broken("findings.confidence", "type", x.isNotNull() & _number(x).isNull()),
                       _broken("findings.confidence", "range", ~_number(x).between(0, 1)))

    of_tier = F.flatten(F.transform(_findings(v), confidence))
    broken = F.when(v.isNull(), None).when(F.col("service") == "research", of_research).when(
        F.col("service") == "score", F.array(*of_score)).otherwise(of_tier)
    # explode would add a filter on the whole expression and push it into every parsing
    # step below, which takes minutes to plan; explode_outer adds none.
    return answers.select("call_id", "service", F.explode_outer(F.array_distinct(broken)).alias("b")).filter(
        "b is not null").select("call_id", "b.field", "b.rule", "service")


def audit_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded model answers checked against the shape that was asked for."""
    calls, presets = load(spark, tables_dir, "provider_calls", "presets")
    return answer_violations(calls, responses.extraction_modes(presets))


def scoring_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the scores under each tag tell later adopters from other researched companies.

    ``auc`` is the share of pairs of an adopter and another company in which the adopter scored higher, equal
    scores counting half.  It comes from counts per score, so no pair is ever formed."""
    scores, log = load(spark, tables_dir, "score_log", "research_log")
    usable = attempts.ok("error") & F.col("research_priority_score").between(0, 5)
    last = attempts.last_per_key(scores.filter(usable).select("rcid", "tag", "seq", "research_priority_score"), ["rcid", "tag"])
    verdicts = _successes(log).groupBy("rcid").agg(F.bool_or("adopted").alias("adopter"))
    counts = last.join(verdicts, "rcid", "left").groupBy("tag", F.col("research_priority_score").alias("score")).agg(
        F.count("*").alias("scored"), F.count("adopter").alias("researched"), F.count_if("adopter").alias("adopters"))
    others = F.col("researched") - F.col("adopters")
    below = F.sum(others).over(Window.partitionBy("tag").orderBy("score")) - others / 2
    high = lambda c: F.coalesce(F.sum(F.when(F.col("score") >= 4, F.col(c))), F.lit(0))
    per_tag = counts.withColumn("won", F.col("adopters") * below).groupBy("tag").agg(
        *[F.sum(c).alias(c) for c in ("scored", "researched", "adopters", "won")],
        high("researched").alias("selected"), high("adopters").alias("selected_adopters"))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return scores.select("tag").distinct().join(per_tag, "tag", "left").select(
        "tag", none("scored"), none("researched"), none("adopters"),
        F.try_divide("won", F.col("adopters") * others).alias("auc"), none("selected"), none("selected_adopters"),
        F.coalesce(F.col("adopters") - F.col("selected_adopters"), F.lit(0)).alias("missed_adopters"))
