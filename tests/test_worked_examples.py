"""Hand-worked expectations on a small attempt log."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scoutlake.operators import attempts, ordered, reports, reshape
from tests.fixtures import worked_log


@pytest.fixture(scope="module")
def log(spark):
    return worked_log(spark)


def test_best_attempt_prefers_latest_success(log):
    kept = sorted(r.seq for r in attempts.best_attempt(log).collect())
    assert kept == [2, 3, 6, 7, 8]


def test_best_attempt_is_idempotent(log):
    once = attempts.best_attempt(log)
    twice = attempts.best_attempt(once)
    assert sorted(map(tuple, once.select("rcid", "preset", "seq", "first_seq").collect())) == \
        sorted(map(tuple, twice.select("rcid", "preset", "seq", "first_seq").collect()))


def test_explode_gives_max_one_rows(log):
    assert reshape.explode_findings(log).count() == 13
    assert reshape.explode_findings(attempts.best_attempt(log).drop("ok", "first_seq")).count() == 10


def test_result_stats_overall(log):
    r = reports.result_stats(log).filter("group = 'all'").first()
    assert r.errors == 3 and r.adoption_rate == 0.8 and r.total_findings == 9
    assert r.cost_total == 1.8 and r.cost_avg == 0.45 and r.cost_median == 0.35
    assert r.cost_stdev == pytest.approx(0.310913, abs=1e-6)
    assert r.duration_avg == 40.0


def test_run_summary_overall(log):
    r = reports.run_summary(log).filter("group = 'all'").first()
    assert (r.cost_total, r.cost_mean, r.cost_min, r.hit_rate, r.duration_mean) == (1.8, 0.36, 0.0, 112.5, 70.0)


def test_experiment_summary_total(log):
    r = reports.experiment_summary(log).filter(F.col("preset").isNull() & F.col("priority").isNull()).first()
    assert r.cost_total == pytest.approx(2.3) and r.cost_mean == pytest.approx(0.46) and r.affordable == 8695


@pytest.mark.parametrize("cap,failed,admitted", [("0.50", False, [1, 2, 3]), ("0.60", False, [1, 2, 3, 4, 5, 6]),
                                                 ("0.60", True, [1, 2, 3, 4])])
def test_budget_cutoff(spark, log, cap, failed, admitted):
    params = spark.createDataFrame([("r1", Decimal(cap))], "run_id string, cap_usd decimal(18,8)")
    for width in (1 << 20, 2, 3):
        got = ordered.budget_cutoff(log, params, count_failed_cost=failed, width=width)
        assert sorted(r.seq for r in got.filter("admitted").collect()) == admitted


def test_review_sample_top_two(log):
    got = reports.review_sample(log, n=2).orderBy("review_rank").collect()
    assert [(r.review_rank, r.seq) for r in got] == [(1, 6), (2, 8)]
    assert got[0].AI_tool_used == "tool6"


def test_pending_work_and_retry(spark, log):
    inputs = spark.createDataFrame([(i,) for i in range(1, 6)], "rcid long")
    ok = attempts.ok("error")
    assert sorted(r.rcid for r in attempts.pending_work(inputs, log).collect()) == [5]
    assert sorted(r.rcid for r in attempts.pending_work(inputs, log, success=ok, retry_errors=True).collect()) == [4, 5]


def test_pending_by_preset(spark, log):
    inputs = spark.createDataFrame([(i,) for i in range(1, 6)], "rcid long")
    presets = spark.createDataFrame([("a",), ("b",)], "preset string")
    got = attempts.pending_by_preset(inputs, presets, log).collect()
    assert sorted(r.rcid for r in got if r.preset == "a") == [4, 5]
    assert sorted(r.rcid for r in got if r.preset == "b") == [2, 3, 4, 5]


def test_key_status_both_flags(spark, log):
    ok = attempts.ok("error")
    got = {r.rcid: (r.ever_ok, r.ever_failed) for r in attempts.key_status(log, success=ok).collect()}
    assert got == {1: (True, True), 2: (True, True), 3: (True, False), 4: (False, True)}


def test_budget_projection_verdicts(spark):
    from tests.fixtures import research_rows

    rows = []
    for i, (preset, cost) in enumerate([("p1", "0.25"), ("p2", "0.50"), ("p3", "1.00")]):
        rows.append({"seq": i, "rcid": i, "preset": preset, "cost_usd": Decimal(cost)})
    got = {r.preset: r for r in reports.budget_projection(research_rows(spark, rows)).collect()}
    assert got["p1"].verdict == "full"
    assert got["p2"].verdict == "p5_plus" and got["p2"].extra_p4 == 3600
    assert got["p3"].verdict == "insufficient" and got["p3"].extra_p4 is None


def test_budget_cutoff_with_refund(spark):
    """A negative cost (a refund, made up for the test) can bring spend back
    under the cap, but nothing after the first blocked line is admitted."""
    from tests.fixtures import research_rows

    rows = [{"seq": i, "rcid": i, "preset": "a", "run_id": "r", "cost_usd": Decimal(c)}
            for i, c in enumerate(["0.40", "0.30", "-0.50", "0.10"], start=1)]
    params = spark.createDataFrame([("r", Decimal("0.50"))], "run_id string, cap_usd decimal(18,8)")
    got = ordered.budget_cutoff(research_rows(spark, rows), params)
    assert sorted(r.seq for r in got.filter("admitted").collect()) == [1, 2]
