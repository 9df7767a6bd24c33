"""Configuration tables of any size, budgets met exactly, dense calls and lists of several blocks."""

import pytest
from pyspark.sql import functions as F

from scoutlake.operators.ordered import rate_audit
from scoutlake.operators.reports import budget_projection
from scoutlake.plans.research import tier_chain


def test_long_tier_chain_is_followed_whole(spark):
    rows = [(f"tier-{i:02}", f"tier-{i + 1:02}" if i < 11 else None, float(i)) for i in range(12)]
    schema = "preset string, next_tier string, unit_cost_usd double"
    assert tier_chain(spark.createDataFrame(rows, schema)) == [(p, c) for p, _, c in rows]
    for bad in ([("tier-x", None, 1.0)], [("tier-a", "tier-b", 1.0), ("tier-b", "tier-a", 1.0)]):
        with pytest.raises(ValueError):
            tier_chain(spark.createDataFrame(rows + bad, schema))


def test_budget_met_exactly(spark):
    costs = [("a", None, "0.9")] * 10 + [("a", None, "1.0")]  # eleven costs that add up to ten
    costs += [("b", None, "0.4")]
    df = spark.createDataFrame(costs, "preset string, error string, c string").withColumn("cost_usd", F.col("c").cast("decimal(18,8)"))
    got = {r.preset: r for r in budget_projection(df, budget=4000, n5=4400, n4=5600).collect()}
    assert (got["a"].by_mean, got["a"].verdict, got["a"].extra_p4) == (4400, "p5_plus", 0)
    assert (got["b"].by_mean, got["b"].verdict, got["b"].extra_p4) == (10_000, "full", None)


def test_rate_audit_at_the_edges_and_per_second(spark):
    starts = [0, 0, 59, 60, 60.5, 60.9, 61, 120]
    df = spark.createDataFrame([(i, float(s)) for i, s in enumerate(starts)], "call_id long, s double").select(
        "call_id", F.lit("search").alias("service"), F.timestamp_micros((F.col("s") * 1_000_000).cast("long")).alias("started_at"))
    for bucket_s in (60, 600):
        got = sorted(tuple(r) for r in rate_audit(df, limit=100, bucket_s=bucket_s, per_second=2).collect())
        assert [r[2] for r in got] == [sum(s - 60 < t <= s for t in starts) for s in starts]
        assert [r[4] for r in got] == [sum(s - 1 < t <= s for t in starts) > 2 for s in starts]
