"""Answer shapes and open research requests on rows made up for these tests."""

import json

from scoutlake import schemas
from scoutlake.plans import analytics, reviews
from tests.conftest import data_dir


def call(call_id, service, answer):
    text = answer if isinstance(answer, str) else json.dumps(answer)
    body = {"status": "completed", "output_text": text} if service == "research" else {
        "choices": [{"message": {"content": text}}]}
    return {"call_id": call_id, "service": service, "preset": "p", "http_status": 200, "body": json.dumps(body)}


FINDING = {"finding_id": 1, "AI_tool_used": "a", "use_case": "b", "business_function": "c", "evidence_description": "d",
           "source_url": "e", "source_type": "f"}
GOOD = {"company_id": 4.0, "company_name": "x", "genai_adoption_found": True, "findings": [FINDING], "no_finding_reason": None}


def test_answers_are_checked_against_their_shape(spark):
    odd = {**FINDING, "finding_id": "1", "Source_url": "E"}
    del odd["source_url"]
    rows = [
        call(1, "research", GOOD),
        call(2, "research", {**GOOD, "company_id": 4.5, "genai_adoption_found": None, "findings": [odd, odd, 7], "more": 1}),
        call(3, "research", {"findings": "none"}),
        call(4, "research", "no object"),
        call(5, "score", {"online_presence_score": 0, "research_priority_score": "4", "free": 1}),
        call(6, "score", {"online_presence_score": 10}),
        call(7, "tier", {"findings": [{"confidence": 1.2}, {"confidence": "high"}, {}, {"confidence": 0.5}]}),
        call(8, "tier", {"findings": [{"confidence": None}]}),
        call(9, "research", {**GOOD, "findings": []}),
    ]
    calls = spark.createDataFrame([tuple(r.get(f) for f in schemas.PROVIDER_CALLS.fieldNames()) for r in rows], schemas.PROVIDER_CALLS)
    got = sorted(tuple(r) for r in reviews.answer_violations(calls, {"p": "strict"}).collect())
    assert got == sorted([
        (2, "company_id", "type", "research"), (2, "genai_adoption_found", "type", "research"),
        (2, "findings", "type", "research"), (2, "more", "extra", "research"),
        (2, "findings.finding_id", "type", "research"), (2, "findings.source_url", "missing", "research"),
        (2, "findings.Source_url", "extra", "research"),
        (3, "company_id", "missing", "research"), (3, "company_name", "missing", "research"),
        (3, "genai_adoption_found", "missing", "research"), (3, "no_finding_reason", "missing", "research"),
        (3, "findings", "type", "research"),
        (5, "online_presence_score", "range", "score"), (5, "research_priority_score", "type", "score"),
        (6, "research_priority_score", "missing", "score"),
        (7, "findings.confidence", "range", "tier"), (7, "findings.confidence", "type", "tier"),
        (8, "findings.confidence", "type", "tier"),
    ])


def test_requests_cover_open_research_pairs(spark):
    d = data_dir("0.001")
    got = {(r["rcid"], r["preset"]): r for r in reviews.build_research_requests(spark, d).collect()}
    pairs = {tuple(r) for r in analytics.pending_by_preset(spark, d).collect() if not r["preset"].startswith("tier-")}
    prompts = {r["rcid"]: r["prompt"] for r in analytics.render_prompts(spark, d).collect()}
    assert got and set(got) == pairs
    for (rcid, _), r in got.items():
        assert r["prompt"] == prompts[rcid] and r["model"]
        assert (r["instructions"] is None) == r["with_schema"]
