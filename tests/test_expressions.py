"""Column expressions and response parsing on small made-up inputs."""

import json

from pyspark.sql import functions as F

from scoutlake.functions import jsonx
from scoutlake.functions.text import sanitize
from scoutlake.operators import reshape, responses
from scoutlake import schemas


def calls(spark, rows):
    names = schemas.PROVIDER_CALLS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.PROVIDER_CALLS)


def test_extract_modes(spark):
    df = spark.createDataFrame([('note {"k":"}"} and {"z":1}',), ('  {"a": 1}  ',), ('{"a": 1',), ("{'a': 1}",)], "t string")
    got = df.select(*[jsonx.extract("t", m).alias(m) for m in jsonx.MODES]).collect()
    assert tuple(got[0]) == (None, '{"k":"}"}', None)
    assert tuple(got[1]) == ('{"a": 1}', '{"a": 1}', '{"a": 1}')
    assert tuple(got[2]) == (None, None, None)
    assert tuple(got[3]) == (None, None, None)


def test_sanitize_is_idempotent_and_complete(spark):
    text = "a b c‐d‑e–f—g‘h’i“j”k·l…m"
    df = spark.createDataFrame([(text,), (None,)], "t string")
    once = df.select(sanitize("t").alias("t"))
    twice = once.select(sanitize("t").alias("t"))
    assert once.collect()[0].t == "a b c-d-e-f-g'h'i\"j\"k.l...m"
    assert once.collect() == twice.collect()
    assert once.collect()[1].t is None


def test_parse_scores_coercion(spark):
    def body(content):
        return json.dumps({"choices": [{"message": {"content": content}}]})

    rows = [
        {"call_id": 1, "rcid": 1, "service": "score", "http_status": 200,
         "body": body(json.dumps({"online_presence_score": "4", "research_priority_score": 4.7, "reasoning": "r"}))},
        {"call_id": 2, "rcid": 2, "service": "score", "http_status": 200, "body": body(json.dumps({"reasoning": "x"}))},
        {"call_id": 3, "rcid": 3, "service": "score", "http_status": 200,
         "body": body(json.dumps({"online_presence_score": "high", "research_priority_score": 3}))},
        {"call_id": 4, "rcid": 4, "service": "score", "http_status": 200,
         "body": body("```json\n{\"research_priority_score\": 3}\n```")},
        {"call_id": 5, "rcid": 5, "service": "score", "http_status": 500, "error": "http_error: 500", "body": None},
    ]
    got = {r.call_id: r for r in responses.parse_scores(calls(spark, rows)).collect()}
    assert (got[1].online_presence_score, got[1].research_priority_score, got[1].failed) == (4, 4, False)
    assert (got[2].online_presence_score, got[2].research_priority_score, got[2].failed) == (0, 0, False)
    assert (got[3].online_presence_score, got[3].research_priority_score, got[3].failed, got[3].reasoning) == (0, 0, True, "")
    assert got[4].failed and got[5].failed


def test_research_failure_keeps_cost(spark):
    body = {"id": "resp_1", "status": "failed", "output_text": None,
            "usage": {"input_tokens": 10, "output_tokens": 5, "total_tokens": 15, "cost": {"total_cost": 0.12}},
            "output": [{"type": "search_results", "results": [{"url": "u1"}, {"url": "u1"}]}]}
    rows = [{"call_id": 1, "rcid": 1, "service": "research", "preset": "deep", "http_status": 200, "body": json.dumps(body)},
            {"call_id": 2, "rcid": 2, "service": "research", "preset": "deep", "error": "timeout: read", "body": None}]
    got = {r.call_id: r for r in responses.parse_research_responses(calls(spark, rows), {"deep": "strict"}).collect()}
    assert got[1].error_kind == "status_failed" and got[1].cost == 0.12 and got[1].citations == ["u1", "u1"]
    assert got[2].error_kind == "transport" and got[2].cost is None and got[2].citations == []


def test_distinct_tools_keeps_first_seen(spark):
    from tests.fixtures import finding, research_rows

    f = [finding(1, "B"), finding(2, " "), finding(3, "A, B"), finding(4, "B")]
    df = research_rows(spark, [{"seq": 1, "rcid": 1, "preset": "p", "genai_adoption_found": True, "findings": f}])
    r = reshape.distinct_tools(df).first()
    assert (r.tools, r.n_tools) == ("B, A, B", 2)


def test_classify_probes_status_bounds(spark):
    rows = [{"call_id": i, "rcid": i, "service": "site", "http_status": s} for i, s in enumerate([199, 200, 399, 400])]
    rows.append({"call_id": 9, "rcid": 9, "service": "site", "error": "ConnectError: name resolution failed"})
    got = {r.call_id: r for r in responses.classify_probes(calls(spark, rows)).collect()}
    assert [got[i].alive for i in range(4)] == [False, True, True, False]
    assert got[9].error == "DNS lookup failed" and got[0].error is None


def test_domain_redirects(spark):
    rows = [(1, ("https://www.a.test", None, None, "https://A.test/x", None)),
            (2, ("https://www.a.test", None, None, "https://a.test:8443", None)),
            (3, (" ", None, None, "https://b.test", None))]
    df = spark.createDataFrame(rows, f"seq long, website_check {schemas.WEBSITE_CHECK.simpleString()}")
    got = {r.seq: r.is_redirect for r in reshape.flag_domain_redirects(df).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_split_categories(spark):
    df = spark.createDataFrame([(1, "x, y,,z", ""), (2, None, "  ")], "seq long, category_list string, category_groups_list string")
    got = {r.seq: (r.categories, r.category_groups) for r in reshape.split_categories(df).collect()}
    assert got == {1: (["x", "y", "", "z"], []), 2: ([], [])}


def test_flatten_fills_five_slots(spark):
    hits = lambda n: [("t%d" % i, "u", "c", 0.5) for i in range(n)]
    search_t = schemas.SEARCH.simpleString()
    rows = [(n, (None, None, n, (None, hits(n)), None)) for n in (0, 2, 7)]
    df = spark.createDataFrame(rows, f"seq long, search {search_t}")
    got = reshape.flatten_search_results(df).groupBy("seq").agg(F.count_if("filled").alias("n")).collect()
    assert {r.seq: r.n for r in got} == {0: 0, 2: 2, 7: 5}


def test_scored_findings_numbering(spark):
    from tests.fixtures import finding, research_rows

    rows = [{"seq": 1, "findings": [finding(5), finding(9)]}, {"seq": 2, "findings": [finding(1)]},
            {"seq": 3, "findings": []}, {"seq": 4, "findings": None, "no_finding_reason": "limited_online_presence"}]
    got = sorted(tuple(r) for r in reshape.explode_scored_findings(research_rows(spark, rows))
                 .select("seq", "finding_number", "adopted", "reason").collect())
    assert got == [(1, 1, True, None), (1, 2, True, None), (2, 1, True, None), (3, 1, False, "no_evidence"),
                   (4, 1, False, "limited_online_presence")]
