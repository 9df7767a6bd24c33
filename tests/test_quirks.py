"""Behaviours that are easy to get wrong, each stated on a few hand-built
rows.  All rows are made up for the tests."""

from decimal import Decimal

from scoutlake import schemas
from scoutlake.operators import reports, reshape, selection
from scoutlake.plans.exports import blank_zero_costs
from tests.fixtures import research_rows


def companies(spark, rows):
    """rows: dicts with any company fields; the rest are null."""
    names = schemas.COMPANIES.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.COMPANIES)


def scores(spark, rows):
    return spark.createDataFrame(rows, "seq long, tag string, rcid long, research_priority_score int, "
                                       "online_presence_score int, error string")


def test_filter_before_last_wins(spark):
    """A later low score does not remove an earlier high one."""
    s = scores(spark, [(1, "v1", 7, 5, 3, None), (2, "v1", 7, 2, 3, None), (3, "v1", 8, 4, 1, None),
                       (4, "v1", 8, 5, None, None)])
    got = {r.rcid: (r.research_priority_score, r.seq) for r in selection.qualifying_scores(s).collect()}
    assert got == {7: (5, 1), 8: (5, 4)}


def test_score_failures_count_in_bucket_zero(spark):
    """A handled failure stores score 0 and counts there, unless excluded;
    out-of-range and null scores count only in the total."""
    s = scores(spark, [(1, "v1", 1, 0, 0, "parse_error"), (2, "v1", 2, 0, 3, ""), (3, "v1", 3, 4, 2, None),
                       (4, "v1", 4, 9, 1, None), (5, "v1", 5, None, None, None), (6, "v2", 6, 5, 5, None)])
    got = {r.score: (r["count"], r.pct) for r in reports.score_distribution(s).collect()}
    assert got[0] == (2, 40.0) and got[4] == (1, 20.0) and sum(c for c, _ in got.values()) == 3
    kept = {r.score: r["count"] for r in reports.score_distribution(s, exclude_errors=True).collect()}
    assert kept[0] == 1 and sum(kept.values()) == 2


def test_hit_rate_can_exceed_one_hundred(spark):
    """Hit rate is findings per 100 attempts, not a share of companies."""
    log = research_rows(spark, [{"seq": 1, "rcid": 1, "preset": "a", "priority": 5, "findings_count": 3,
                                 "genai_adoption_found": True, "cost_usd": Decimal("0.1")}])
    total = [r for r in reports.run_summary(log).collect() if r.group == "all"][0]
    assert total.hit_rate == 300.0


def test_zero_costs_are_blank_only_in_files(spark):
    log = research_rows(spark, [{"seq": 1, "rcid": 1, "preset": "a", "cost_usd": Decimal("0"), "input_tokens": 0,
                                 "total_tokens": 5}])
    row = blank_zero_costs(log).collect()[0]
    assert row.cost_usd is None and row.input_tokens is None and row.total_tokens == 5
    assert log.collect()[0].cost_usd == Decimal("0E-8")


def test_zero_limit_means_none_and_no_limit_means_all(spark):
    rows = companies(spark, [{"seq": i, "rcid": str(100 + i), "name": f"n{i}", "cb_url": "https://cb.test/x"}
                             for i in range(1, 6)])
    assert selection.slice_rows(rows, offset=0, limit=0).count() == 0
    assert selection.slice_rows(rows, offset=1, limit=None).count() == 4
    cands = spark.createDataFrame([(i, 4 + i % 2) for i in range(30)], "rcid long, research_priority_score int")
    assert selection.stratified_sample(cands, n=0).count() == 30


def test_scheme_less_homepage_is_invalid_but_probed_with_https(spark):
    rows = companies(spark, [
        {"seq": 1, "rcid": " 42 ", "name": "A", "cb_url": "https://cb.test/a", "homepage_url": "a.test"},
        {"seq": 2, "rcid": "4x2", "name": " ", "cb_url": "https://cb.test/b", "homepage_url": "HTTPS://b.test"},
        {"seq": 3, "rcid": "7", "name": "C", "cb_url": "cb.test/c", "homepage_url": "  "},
        {"seq": 4, "rcid": "8", "name": "D", "cb_url": "https://cb.test/d", "homepage_url": ""},
    ])
    v = {r.seq: (r.valid, r.reasons, r.name_clean) for r in selection.validate_companies(rows).collect()}
    assert v[1] == (False, "bad homepage_url", "A")
    assert v[2][0] is False and "bad rcid" in v[2][1] and v[2][2] == "Unknown"
    assert v[3] == (False, "bad cb_url", "C") and v[4] == (True, None, "D")
    urls = {r.seq: (r.url, r.error) for r in reshape.normalize_urls(rows).collect()}
    assert urls[1] == ("https://a.test", None)
    assert urls[2][0] == "https://HTTPS://b.test"
    assert urls[3] == ("https://  ", None)  # only spaces: not trimmed, so probed as given
    assert urls[4] == ("", "No URL provided")


def test_key_that_failed_then_succeeded_is_counted_once(spark):
    from scoutlake.operators.attempts import key_status, ok

    log = spark.createDataFrame([(1, 9, "timeout"), (2, 9, None), (3, 10, "")], "seq long, rcid long, error string")
    got = key_status(log, success=ok("error")).collect()
    assert sorted((r.rcid, r.ever_ok, r.ever_failed, r.attempts) for r in got) == [(9, True, True, 2), (10, True, False, 1)]
    assert len(got) == log.select("rcid").distinct().count()
