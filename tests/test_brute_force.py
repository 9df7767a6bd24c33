"""Queries whose result SQL cannot state, checked against plain-Python
versions that read the same Parquet tables row by row.

Each Python version is written from the definition of the query, not from
its Spark code: JSON is parsed with ``json.loads``, the balanced scan is a
character loop, and the tier escalation is an explicit walk along the chain.
"""

import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir, norm
from scoutlake.plans import analytics, research

SIZES = ["0.01", "odd"]


def rows(sf, name, columns=None):
    return pq.read_table(os.path.join(data_dir(sf), f"{name}.parquet"), columns=columns).to_pylist()


def json_object(text):
    """The parsed object when ``text`` is exactly one JSON object, else None."""
    if text is None or not text.lstrip(" ").startswith("{"):
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def balanced(text):
    """From the first '{' to the brace that closes it.  Strings are blanked out
    first, then brace pairs without braces inside, until the first one closes."""
    start = text.find("{")
    if start < 0:
        return None
    rest = re.sub(r'"(?:[^"\\]|\\.)*(?:"|\\?\Z)', lambda m: "." * len(m[0]), text[start:], flags=re.S)
    while pair := re.search(r"\{[^{}]*\}", rest):
        if pair.start() == 0:
            return text[start:start + pair.end()]
        rest = rest[:pair.start()] + "." * len(pair[0]) + rest[pair.end():]
    return None


def candidate(text, mode):
    if mode == "strict":
        return text.strip()
    if mode == "balanced":
        return balanced(text)
    start, end = text.find("{"), text.rfind("}")
    return text[start:end + 1] if start >= 0 and end > start else None


def extract(text, mode):
    c = candidate(text, mode)
    return c if c is not None and json_object(c) is not None else None


def test_extract_modes_on_a_worked_example():
    text = 'note {"k":"}"} and {"z":1}'
    assert [extract(text, m) for m in ("strict", "balanced", "outer")] == [None, '{"k":"}"}', None]


@pytest.mark.parametrize("sf", SIZES)
def test_extract_json_matches_python(spark, sf):
    want = set()
    for call in rows(sf, "provider_calls", ["call_id", "service", "body"]):
        body = json_object(call["body"]) if call["service"] == "research" else None
        text = body.get("output_text") if body is not None else None
        if not isinstance(text, str):
            continue
        for mode in ("strict", "balanced", "outer"):
            e = extract(text, mode)
            want.add((call["call_id"], mode, e is not None, e))
    got = {tuple(r) for r in analytics.extract_json(spark, data_dir(sf)).collect()}
    assert {w[1] for w in want if w[2]} == {"strict", "balanced", "outer"}
    assert got == want


def parse_research(call, mode):
    """One research call parsed by the rules of the research response."""
    body = json_object(call["body"])
    status = call["http_status"]
    if call["error"] is not None or (status is not None and status >= 400) or body is None:
        return (call["call_id"], None, None, None, None, (), "transport", None, None, None)
    usage = body.get("usage") or {}
    cost = (usage.get("cost") or {}).get("total_cost")
    output = body.get("output") or []
    citations = tuple(r.get("url") for o in output if o.get("type") == "search_results"
                      for r in (o.get("results") or []))
    text = body.get("output_text")
    if text in (None, ""):
        parts = [c.get("text") for o in output if o.get("type") == "message" for c in (o.get("content") or [])]
        text = "".join(p for p in parts if p is not None) or None
    answer = json_object(extract(text, mode)) if text is not None else None
    if body.get("status") == "failed":
        kind = "status_failed"
    elif text is None or text.strip() == "":
        kind = "empty_response"
    elif answer is None:
        kind = "parse_error"
    else:
        kind = None
    findings = answer.get("findings") if kind is None else None
    adopted = answer.get("genai_adoption_found") if kind is None else None
    return (
        call["call_id"], body.get("id"), usage.get("input_tokens"), usage.get("output_tokens"), cost, citations, kind,
        text[:500] if text is not None else None,
        (len(findings) if isinstance(findings, list) else 0) if kind is None else None,
        adopted if isinstance(adopted, bool) else None,
    )


@pytest.mark.parametrize("sf", SIZES)
def test_parse_research_responses_matches_python(spark, sf):
    modes = {p["preset"]: p["extraction"] for p in rows(sf, "presets")}
    want = sorted(
        (tuple(norm(x) for x in parse_research(c, modes.get(c["preset"]) or "strict"))
         for c in rows(sf, "provider_calls") if c["service"] == "research"),
        key=repr,
    )
    assert {w[6] for w in want} >= {None, "transport", "parse_error"}
    got = analytics.parse_research_responses(spark, data_dir(sf))
    got = sorted((tuple(norm(x) for x in r) for r in got.select(
        "call_id", "response_id", "input_tokens", "output_tokens", "cost", "citations", "error_kind", "preview",
        "findings_count", "adopted").collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("sf", SIZES)
def test_scoring_prompt_sections(spark, sf):
    expected = {}
    for r in rows(sf, "search_log", ["seq", "name", "search"]):
        s = r["search"] or {}
        hits = ((s.get("raw_response") or {}).get("results")) or []
        if s.get("error"):
            section = "error"
        elif not hits:
            section = "no_results"
        else:
            section = "hits"
        expected[r["seq"]] = (section, len(hits) if section == "hits" else 0, r["name"], hits)
    got = analytics.build_scoring_prompts(spark, data_dir(sf)).collect()
    assert sorted(r["seq"] for r in got) == sorted(expected)
    for r in got:
        section, listed, name, hits = expected[r["seq"]]
        assert (r["section"], r["hits_listed"]) == (section, listed)
        assert (name if name is not None else "None") in r["prompt"]
        if section == "hits":
            for i, h in enumerate(hits, start=1):
                assert f"[{i}] {h['title'] if h['title'] is not None else 'None'}" in r["prompt"]
        else:
            assert "\n[1] " not in r["prompt"].split("Hits found", 1)[-1]


def tier_chain(presets):
    nxt = {p["preset"]: p["next_tier"] for p in presets if p["preset"].startswith("tier-") or p["next_tier"]}
    roots = sorted(p for p in nxt if p not in set(nxt.values()))
    chain, cur = [], roots[0] if roots else None
    while cur in nxt:
        chain.append(cur)
        cur = nxt[cur]
    return chain


def tier_answer(call):
    """(findings, highest confidence, adopted, escalate, reason) of a tier call."""
    body = json_object(call["body"]) or {}
    choices = body.get("choices") or [{}]
    content = ((choices[0] or {}).get("message") or {}).get("content")
    obj = json_object(extract(content, "outer")) if isinstance(content, str) else None
    if obj is None:
        return 0, 0.0, None, False, None
    findings = obj.get("findings") if isinstance(obj.get("findings"), list) else []
    conf = [f.get("confidence") if isinstance(f, dict) and f.get("confidence") is not None else 0.0 for f in findings]
    adopted, escalate = obj.get("genai_adoption_found"), obj.get("recommend_escalation")
    return (len(findings), float(max(conf)) if conf else 0.0, adopted if isinstance(adopted, bool) else None,
            escalate is True, obj.get("escalation_reason"))


def tiered_by_python(spark, sf):
    valid = {int(r["rcid"].strip()) for r in analytics.validate_companies(spark, data_dir(sf)).collect() if r["valid"]}
    presets = rows(sf, "presets")
    unit = {p["preset"]: p["unit_cost_usd"] for p in presets}
    latest = {}
    for c in rows(sf, "provider_calls"):
        if c["service"] == "tier":
            k = (c["rcid"], c["preset"])
            if k not in latest or c["call_id"] > latest[k]["call_id"]:
                latest[k] = c
    out = {}
    for rcid in valid:
        stage, run, cost, go, last = "1", 0, Decimal(0), True, (0, 0.0, None, False, None, None)
        for level, preset in enumerate(tier_chain(presets)):
            call = latest.get((rcid, preset))
            if not go or call is None:
                go = False
                continue
            stage, run, cost = ("2A", "2B", "3")[level], run + 1, cost + unit[preset]
            last = (*tier_answer(call), call["started_at"].replace(tzinfo=None))
            go = last[3]
        out[rcid] = (stage, run, cost, *last)
    return out


@pytest.mark.parametrize("sf", SIZES)
def test_tiered_research_matches_python(spark, sf):
    want = tiered_by_python(spark, sf)
    got = research.tiered_research(spark, data_dir(sf)).collect()
    assert sorted(r["rcid"] for r in got) == sorted(want)
    assert {w[0] for w in want.values()} >= {"1", "2A"}
    for r in got:
        stage, run, cost, n, conf, adopted, escalate, reason, at = want[r["rcid"]]
        assert (r["stage_reached"], r["tiers_run"], r["total_cost"]) == (stage, run, cost)
        assert (r["n_findings"], r["escalate"], r["escalation_reason"]) == (n, escalate, reason)
        assert r["max_confidence"] == pytest.approx(conf) and r["adopted"] == adopted
        assert (r["last_call_at"].replace(tzinfo=None) if r["last_call_at"] else None) == at


@pytest.mark.parametrize("sf", SIZES)
def test_stage_progress_adds_up(spark, sf):
    tiers = {r["rcid"]: r for r in research.tiered_research(spark, data_dir(sf)).collect()}
    first = {}
    for c in rows(sf, "provider_calls", ["rcid", "service", "started_at"]):
        if c["service"] == "tier" and c["rcid"] in tiers:
            first[c["rcid"]] = min(first.get(c["rcid"], c["started_at"]), c["started_at"])
    runs = {}
    for rcid, t in first.items():
        run = runs.setdefault("tiered_" + t.strftime("%Y%m%d"), [])
        run.append(tiers[rcid])
    got = {r["run_id"]: r for r in research.stage_progress(spark, data_dir(sf)).collect()}
    assert set(got) == set(runs)
    for run_id, members in runs.items():
        g = got[run_id]
        assert g["processed"] == len(members)
        assert g["cost"] == sum((m["total_cost"] for m in members), Decimal(0))
        assert g["findings"] == sum(m["n_findings"] for m in members)
        for s in ("2A", "2B", "3"):
            assert g[f"stage_{s}"] == sum(m["stage_reached"] == s for m in members)
        assert g["pct_complete"] == pytest.approx(100.0 * len(members) / len(tiers))


@pytest.mark.parametrize("sf", SIZES)
def test_preset_experiment_uses_one_sample_for_every_preset(spark, sf):
    presets = [p["preset"] for p in rows(sf, "presets")
               if p["next_tier"] is None and not p["preset"].startswith("tier-")]
    sample = analytics.stratified_sample(spark, data_dir(sf), n=25).collect()
    per_priority = {}
    for r in sample:
        if r["priority"] in (4, 5):
            per_priority[r["priority"]] = per_priority.get(r["priority"], 0) + 1
    got = research.preset_experiment(spark, data_dir(sf)).collect()
    groups = {(r["preset"], r["priority"]): r["rows"] for r in got if r["preset"] is not None}
    assert groups == {(p, k): n for p in presets for k, n in per_priority.items()}
    total = [r for r in got if r["preset"] is None]
    assert len(total) == 1 and total[0]["rows"] == len(presets) * sum(per_priority.values())


def tier_findings(call):
    """The findings of a tier answer whose content holds one JSON object."""
    body = json_object(call["body"]) or {}
    content = (((body.get("choices") or [{}])[0] or {}).get("message") or {}).get("content")
    obj = json_object(extract(content, "outer")) if isinstance(content, str) else None
    found = obj.get("findings") if obj is not None else None
    return obj, [f for f in found if isinstance(f, dict)] if isinstance(found, list) else []


@pytest.mark.parametrize("sf", SIZES)
def test_tier_prompts_carry_earlier_answers(spark, sf):
    chain = tier_chain(rows(sf, "presets"))
    latest = {}
    for c in rows(sf, "provider_calls"):
        k = (c["rcid"], c["preset"])
        if c["service"] == "tier" and (k not in latest or c["call_id"] > latest[k]["call_id"]):
            latest[k] = c
    prompts = {(r["rcid"], r["tier"]): r["prompt"] for r in analytics.build_tier_prompts(spark, data_dir(sf)).collect()}
    keys = {rcid for rcid, _ in prompts}
    assert {t for _, t in prompts} == {"tier_quick", "tier_deeper", "tier_full"}
    assert len(prompts) == 3 * len(keys)
    checked = 0
    for rcid in keys:
        for preset, tier in ((chain[0], "tier_deeper"), (chain[1], "tier_full")):
            call = latest.get((int(rcid.strip()), preset))
            obj, found = tier_findings(call) if call is not None else (None, [])
            text = prompts[(rcid, tier)]
            tools = [f["AI_tool_used"] for f in found if (f.get("AI_tool_used") or "").strip()]
            for tool in tools:
                assert f"- {tool}" in text
            checked += len(tools)
            if not found:
                assert "- none" in text
            reason = (obj or {}).get("escalation_reason")
            if tier == "tier_deeper":
                assert f"Why: {reason if isinstance(reason, str) and reason.strip() else 'not given'}" in text
    assert checked > 0
