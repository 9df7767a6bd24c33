"""Recorded provider responses: parsing and failure labelling.

Bodies are JSON text.  Every parse here is a built-in expression (``from_json``,
variant access, higher-order functions), so malformed input gives error values
in its row and never fails a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutlake.functions import jsonx
from scoutlake.functions.text import is_blank

SEARCH_BODY = "struct<answer:string, results:array<struct<title:string, url:string, content:string, score:double>>>"

RESEARCH_BODY = (
    "struct<id:string, model:string, status:string, output_text:string,"
    " error:struct<type:string, message:string>,"
    " usage:struct<input_tokens:bigint, output_tokens:bigint, total_tokens:bigint, cost:struct<total_cost:double>>,"
    " output:array<struct<type:string, content:array<struct<text:string>>, results:array<struct<url:string>>>>>"
)

CHAT_BODY = "struct<choices:array<struct<message:struct<content:string>>>, citations:array<string>, usage:struct<total_tokens:bigint>>"

ANSWER = "struct<genai_adoption_found:boolean, findings:array<string>, recommend_escalation:boolean, escalation_reason:string>"

PREVIEW_CHARS = 500

# Transient failures of screening calls, by status and by error prefix.
TRANSIENT_STATUS = (500, 502, 503, 504)
TRANSIENT_PREFIXES = ("timeout", "connect_error", "protocol_error")
QUOTA_STATUS = 429
AUTH_STATUS = (401, 403)
MAX_RETRIES = 3
BASE_DELAY_S = {"site": 1, "search": 1, "score": 1, "research": 5, "tier": 5}
AUTH_BASE_DELAY_S = 30
DEEP_SERVICES = ("research", "tier")


def call_failed(error: str = "error", status: str = "http_status") -> Column:
    return F.col(error).isNotNull() | F.coalesce(F.col(status) >= 400, F.lit(False))


def chat_content(body: str = "body") -> Column:
    """choices[0].message.content of a chat-style body (null if absent)."""
    env = F.from_json(F.col(body), CHAT_BODY)
    return F.get(env["choices"], 0)["message"]["content"]


def parse_search_responses(calls: DataFrame) -> DataFrame:
    """Typed hits with defaults, the hit count, the answer and the raw body."""
    c = calls.filter(F.col("service") == "search").withColumns({
        "_failed": call_failed() | ~jsonx.is_json_object(F.col("body")),
        "_env": F.from_json(F.col("body"), SEARCH_BODY),
    })
    failed, env = F.col("_failed"), F.col("_env")
    hits = F.transform(
        F.coalesce(env["results"], F.array().cast("array<struct<title:string,url:string,content:string,score:double>>")),
        lambda h: F.struct(
            F.coalesce(h["title"], F.lit("")).alias("title"),
            F.coalesce(h["url"], F.lit("")).alias("url"),
            F.coalesce(h["content"], F.lit("")).alias("content"),
            F.coalesce(h["score"], F.lit(0.0)).alias("score"),
        ),
    )
    empty = F.array().cast("array<struct<title:string,url:string,content:string,score:double>>")
    hits = F.when(failed, empty).otherwise(hits)
    answer = env["answer"]
    return c.select(
        "call_id", "rcid",
        failed.alias("failed"),
        F.size(hits).cast("int").alias("result_count"),
        F.when(failed | is_blank(answer), F.lit(None).cast("string")).otherwise(answer).alias("answer"),
        hits.alias("hits"),
        F.col("body").alias("raw"),
    )


def _int_score(v: Column, key: str) -> tuple[Column, Column]:
    """(value, bad) of an integer score in a parsed object.

    Missing gives 0; an integer or a string holding an integer gives its value;
    another number is truncated toward zero; null or anything else is bad."""
    x = F.try_variant_get(v, f"$.{key}", "variant")
    t = F.schema_of_variant(x)
    s = F.try_variant_get(x, "$", "string")
    is_int = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    is_num = t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    is_int_text = (t == "STRING") & s.rlike(r"^\s*[+-]?[0-9]+\s*$")
    value = (
        F.when(x.isNull(), F.lit(0))
        .when(is_int, F.try_variant_get(x, "$", "bigint").try_cast("int"))
        .when(is_num, F.try_variant_get(x, "$", "double").try_cast("int"))
        .when(is_int_text, F.trim(s).try_cast("int"))
    )
    bad = x.isNotNull() & value.isNull()
    return value, bad


SCORE_FIELDS = ("online_presence_score", "research_priority_score", "reasoning", "failed", "error")


def with_score_answer(df: DataFrame, body: Column, error: Column, status: Column, prefix: str = "") -> DataFrame:
    """Add the parsed fields of the scoring answer held in ``body`` (with the
    call's ``error`` and HTTP ``status``) as columns ``<prefix><field>`` for
    each of ``SCORE_FIELDS``: two integer scores, reasoning, a failure flag and
    an error.

    The content of the first choice must be one JSON object (a code fence or
    prose around it is a failure).  A failure gives scores 0 and ''.  The
    parse is staged in its own projections, so each body is parsed once."""
    n = {k: f"{prefix}_{k}" for k in ("content", "body_ok", "content_ok", "v", "p", "bad_p", "r", "bad_r")}
    d = df.withColumn(n["content"], F.get(F.from_json(body, CHAT_BODY)["choices"], 0)["message"]["content"])
    d = d.withColumns({n["body_ok"]: jsonx.is_json_object(body), n["content_ok"]: jsonx.is_json_object(F.col(n["content"]))})
    body_ok, content_ok = F.col(n["body_ok"]), F.col(n["content_ok"])
    d = d.withColumn(n["v"], F.try_parse_json(F.when(body_ok & content_ok, F.col(n["content"]))))
    v = F.col(n["v"])
    presence, bad_p = _int_score(v, "online_presence_score")
    priority, bad_r = _int_score(v, "research_priority_score")
    d = d.withColumns({n["p"]: presence, n["bad_p"]: bad_p, n["r"]: priority, n["bad_r"]: bad_r})
    presence, priority, bad_p, bad_r = F.col(n["p"]), F.col(n["r"]), F.col(n["bad_p"]), F.col(n["bad_r"])
    http_failed = F.coalesce(status >= 400, F.lit(False))
    failed = error.isNotNull() | http_failed | ~body_ok | ~content_ok | v.isNull() | bad_p | bad_r
    reasoning = F.coalesce(F.try_variant_get(v, "$.reasoning", "string"), F.lit(""))
    why = (
        F.when(error.isNotNull(), error)
        .when(http_failed, F.concat(F.lit("http_error: "), status.cast("string")))
        .when(~body_ok, F.lit("parse_error: body is not a JSON object"))
        .when(~content_ok | v.isNull(), F.lit("parse_error: content is not a JSON object"))
        .when(bad_p | bad_r, F.lit("parse_error: score is not a number"))
    )
    fields = {
        "online_presence_score": F.when(failed, F.lit(0)).otherwise(presence),
        "research_priority_score": F.when(failed, F.lit(0)).otherwise(priority),
        "reasoning": F.when(failed, F.lit("")).otherwise(reasoning),
        "failed": failed,
        "error": why,
    }
    return d.withColumns({f"{prefix}{k}": c for k, c in fields.items()}).drop(*n.values())


def parse_scores(calls: DataFrame) -> DataFrame:
    """Two integer scores, reasoning and a failure flag per scoring call
    (see ``with_score_answer``)."""
    c = calls.filter(F.col("service") == "score").select("call_id", "rcid", "body", "error", "http_status")
    return with_score_answer(c, F.col("body"), F.col("error"), F.col("http_status")).select("call_id", "rcid", *SCORE_FIELDS)


def extraction_mode(modes: dict[str, str], preset: str = "preset") -> Column:
    """The extraction mode of each row's preset ('strict' when unknown)."""
    if not modes:
        return F.lit("strict")
    m = F.create_map(*[x for k, v in sorted(modes.items()) for x in (F.lit(k), F.lit(v or "strict"))])
    return F.coalesce(F.try_element_at(m, F.col(preset)), F.lit("strict"))


def extraction_modes(presets: DataFrame, max_presets: int = 10_000) -> dict[str, str]:
    """preset -> extraction mode, from the small preset configuration table."""
    rows = presets.select("preset", "extraction").limit(max_presets + 1).collect()
    if len(rows) > max_presets:
        raise ValueError("preset table is larger than a configuration table can be")
    return {r["preset"]: r["extraction"] for r in rows if r["preset"] is not None}


def parse_research_responses(calls: DataFrame, modes: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Ids, tokens, cost and citations first (failures keep them), then the
    answer text, the error kind, a preview and the findings.  Columns named
    in ``keep`` are carried through unchanged."""
    c = calls.filter(F.col("service") == "research").withColumns({
        "_transport": call_failed() | ~jsonx.is_json_object(F.col("body")),
        "_env": F.from_json(F.col("body"), RESEARCH_BODY),
    })
    transport, env = F.col("_transport"), F.col("_env")
    out = F.coalesce(env["output"], F.array().cast("array<struct<type:string, content:array<struct<text:string>>, results:array<struct<url:string>>>>"))
    citations = F.flatten(F.transform(
        F.filter(out, lambda o: o["type"] == "search_results"),
        lambda o: F.transform(F.coalesce(o["results"], F.array().cast("array<struct<url:string>>")), lambda r: r["url"]),
    ))
    message_text = F.array_join(F.flatten(F.transform(
        F.filter(out, lambda o: o["type"] == "message"),
        lambda o: F.transform(F.coalesce(o["content"], F.array().cast("array<struct<text:string>>")), lambda t: t["text"]),
    )), "")
    ot = env["output_text"]
    text = F.when(ot.isNotNull() & (ot != ""), ot).otherwise(F.nullif(message_text, F.lit("")))
    c = c.withColumns({"_text": text, "_mode": extraction_mode(modes, "preset")})
    c = jsonx.with_extract(c, F.col("_text"), F.col("_mode"), "_parsed")
    text, parsed = F.col("_text"), F.col("_parsed")
    c = c.withColumn("_answer", F.from_json(parsed, ANSWER))
    answer = F.col("_answer")
    kind = (
        F.when(transport, F.lit("transport"))
        .when(env["status"] == "failed", F.lit("status_failed"))
        .when(is_blank(text), F.lit("empty_response"))
        .when(parsed.isNull(), F.lit("parse_error"))
    )
    c = c.withColumn("_kind", kind)
    kind = F.col("_kind")
    ok_call = ~transport
    return c.select(
        "call_id", "rcid", "preset", *keep,
        F.when(ok_call, env["id"]).alias("response_id"),
        F.when(ok_call, env["usage"]["input_tokens"]).alias("input_tokens"),
        F.when(ok_call, env["usage"]["output_tokens"]).alias("output_tokens"),
        F.when(ok_call, env["usage"]["total_tokens"]).alias("total_tokens"),
        F.when(ok_call, env["usage"]["cost"]["total_cost"]).alias("cost"),
        F.when(ok_call, citations).otherwise(F.array().cast("array<string>")).alias("citations"),
        kind.alias("error_kind"),
        F.when(ok_call, F.substring(text, 1, PREVIEW_CHARS)).alias("preview"),
        F.when(kind.isNull(), F.coalesce(F.size(answer["findings"]), F.lit(0))).cast("int").alias("findings_count"),
        F.when(kind.isNull(), answer["genai_adoption_found"]).alias("adopted"),
        F.when(ok_call, env["status"]).alias("response_status"),
        F.when(ok_call, env["model"]).alias("model_used"),
        F.when(kind.isNull(), parsed).alias("answer_json"),
    )


TIER_FINDINGS = "struct<findings:array<struct<confidence:double>>>"


def _max_confidence(obj: Column) -> Column:
    f = F.from_json(obj, TIER_FINDINGS)["findings"]
    conf = F.transform(F.coalesce(f, F.array().cast("array<struct<confidence:double>>")),
                       lambda x: F.coalesce(x["confidence"], F.lit(0.0)))
    return F.coalesce(F.array_max(conf), F.lit(0.0)), F.coalesce(F.size(f), F.lit(0)).cast("int")


TIER_FIELDS = ("parse_ok", "n_findings", "max_confidence", "escalate", "escalation_reason", "adopted",
               "citation_urls", "total_tokens", "parse_error", "answer_json")


def with_tier_answer(df: DataFrame, body: Column, prefix: str = "") -> DataFrame:
    """Add the parsed fields of the tiered answer held in ``body`` as columns
    ``<prefix><field>`` for each of ``TIER_FIELDS``: findings count, highest
    confidence, escalation flag and reason, adoption, citation URLs (strings or
    objects) and total tokens.  The parse is staged in its own projections, so
    each body is parsed once however many fields use it."""
    env, obj, ans = f"{prefix}_env", f"{prefix}_obj", f"{prefix}_ans"
    d = df.withColumn(env, F.from_json(body, CHAT_BODY))
    d = d.withColumn(obj, jsonx.extract(F.get(F.col(env)["choices"], 0)["message"]["content"], "outer"))
    d = d.withColumn(ans, F.from_json(F.col(obj), ANSWER))
    o, a, e = F.col(obj), F.col(ans), F.col(env)
    max_conf, n = _max_confidence(o)
    cites = F.transform(
        F.coalesce(e["citations"], F.array().cast("array<string>")),
        lambda c: F.when(F.ltrim(c).startswith("{"), F.get_json_object(c, "$.url")).otherwise(c),
    )
    fields = {
        "parse_ok": o.isNotNull(),
        "n_findings": F.when(o.isNotNull(), n).otherwise(F.lit(0)),
        "max_confidence": F.when(o.isNotNull(), max_conf).otherwise(F.lit(0.0)),
        "escalate": F.coalesce(a["recommend_escalation"], F.lit(False)),
        "escalation_reason": a["escalation_reason"],
        "adopted": a["genai_adoption_found"],
        "citation_urls": cites,
        "total_tokens": e["usage"]["total_tokens"],
        "parse_error": F.when(o.isNull(), F.lit("parse_error: no JSON object")),
        "answer_json": o,
    }
    return d.withColumns({f"{prefix}{k}": v for k, v in fields.items()}).drop(env, obj, ans)


def parse_tier_responses(calls: DataFrame) -> DataFrame:
    """Tiered answers, one row per tier call (see ``with_tier_answer``)."""
    c = calls.filter(F.col("service") == "tier").select("call_id", "rcid", "preset", "body")
    return with_tier_answer(c, F.col("body")).select("call_id", "rcid", "preset", *TIER_FIELDS)


TIER_NOTES = ("struct<findings:array<struct<AI_tool_used:string, use_case:string, business_function:string,"
              " evidence_summary:string>>>")


def finding_notes(answer_json: Column) -> Column:
    """The findings of a tiered answer as one line each ('tool; use case;
    function; evidence', missing parts left out), for the next tier's prompt."""
    f = F.coalesce(F.from_json(answer_json, TIER_NOTES)["findings"],
                   F.array().cast("array<struct<AI_tool_used:string, use_case:string, business_function:string, evidence_summary:string>>"))
    lines = F.transform(f, lambda x: F.concat_ws(
        "; ", *[F.when(~is_blank(x[k]), x[k]) for k in ("AI_tool_used", "use_case", "business_function", "evidence_summary")]))
    return F.filter(lines, lambda s: s != "")


def evidence_flags(calls: DataFrame) -> DataFrame:
    """Per tiered answer that parses whole: whether any finding exists (every
    finding is positive evidence) and the highest confidence over all findings."""
    c = calls.filter(F.col("service") == "tier").withColumn("_obj", chat_content())
    c = c.filter(jsonx.is_json_object(F.col("_obj")))
    max_conf, n = _max_confidence(F.col("_obj"))
    return c.select("call_id", (n > 0).alias("positive"), max_conf.alias("max_confidence"), n.alias("n_findings"))


def classify_probes(calls: DataFrame) -> DataFrame:
    """Site probes: alive for status 200..399; transport failures mapped to
    short names; a bad status carries no error text."""
    c = calls.filter(F.col("service") == "site")
    st = F.col("http_status")
    e = F.lower(F.col("error"))
    named = (
        F.when(e.contains("timeout") | e.contains("timed out"), F.lit("Timeout"))
        .when(e.contains("dns") | e.contains("name resolution"), F.lit("DNS lookup failed"))
        .when(e.contains("refused"), F.lit("Connection refused"))
        .when(e.contains("redirect"), F.lit("Too many redirects"))
        .when(e.contains("connect"), F.lit("Connection failed"))
        .otherwise(F.substring(F.col("error"), 1, 100))
    )
    return c.select(
        "call_id", "rcid",
        F.coalesce((st >= 200) & (st < 400), F.lit(False)).alias("alive"),
        st.alias("status_code"),
        F.when(st.isNull(), named).alias("error"),
        F.col("duration_ms").alias("latency_ms"),
    )


def reply_failed(status: int | None, error: str | None) -> bool:
    """Whether a live reply is a failure: an error text or a failure status."""
    return bool(error) or (status is not None and status >= 400)


def retry_delay_s(service: str, status: int | None, error: str | None, attempt: int) -> float | None:
    """Seconds to wait before a live call is repeated; None if it isn't to be: it succeeded, failed
    for good or was repeated often enough.  The same rules as ``classify_failures``."""
    auth = service in DEEP_SERVICES and status in AUTH_STATUS
    passing = status == QUOTA_STATUS or status in TRANSIENT_STATUS or (error or "").lower().startswith(TRANSIENT_PREFIXES)
    if not reply_failed(status, error) or attempt >= MAX_RETRIES or not (passing or auth):
        return None
    return float((AUTH_BASE_DELAY_S if auth else BASE_DELAY_S[service]) * 2 ** attempt)


def classify_failures(calls: DataFrame) -> DataFrame:
    """Failed calls labelled quota, transient or permanent, with the next retry
    delay (base x 2^attempt for three retries) and whether the failure is fatal
    (authentication on a research or tier call after the last retry)."""
    st = F.col("http_status")
    err = F.lower(F.coalesce(F.col("error"), F.lit("")))
    failed = call_failed()
    kind = (
        F.when(st == QUOTA_STATUS, F.lit("quota"))
        .when(st.isin(*TRANSIENT_STATUS) | F.exists(F.array(*[F.lit(p) for p in TRANSIENT_PREFIXES]), lambda p: err.startswith(p)),
              F.lit("transient"))
        .otherwise(F.lit("permanent"))
    )
    deep = F.col("service").isin(*DEEP_SERVICES)
    auth = F.coalesce(st.isin(*AUTH_STATUS), F.lit(False))
    base = F.try_element_at(F.create_map(*[x for kv in BASE_DELAY_S.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]), F.col("service"))
    base = F.when(deep & auth, F.lit(AUTH_BASE_DELAY_S)).otherwise(base)
    retries = ((kind != "permanent") | (deep & auth)) & (F.col("attempt") < MAX_RETRIES)
    delay = F.when(retries, base.cast("double") * F.pow(F.lit(2.0), F.col("attempt")))
    return calls.filter(failed).select(
        "call_id", "service", kind.alias("kind"), base.cast("int").alias("base_s"),
        delay.alias("next_delay_s"), (deep & auth & (F.col("attempt") >= MAX_RETRIES)).alias("fatal"),
    )
