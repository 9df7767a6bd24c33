"""Skewed inputs: one run, company or service holds a third or more of all
rows.  The bucketed and pre-aggregated operators must give the same answers
as a plain Python walk over the rows, at small bucket widths (many buckets
per hot group) and several partitionings.  All rows are made up for the
tests, with odd ones mixed in: null and empty errors, null costs, null
keys, repeated lines, fatal rows and ties in time."""

import random
import statistics
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scoutlake.operators.attempts import best_attempt, last_per_key
from scoutlake.operators.components import components
from scoutlake.operators.ordered import budget_cutoff, rate_audit, running_progress
from scoutlake.operators.stats import exact_median

HOT_RUN, HOT_KEY = "hot", 42


def is_ok(error):
    return error is None or error == ""


@pytest.fixture(scope="module")
def attempts(spark):
    rnd = random.Random(11)
    rows = []
    base = datetime(2025, 10, 1, tzinfo=timezone.utc)
    for seq in range(1, 901):
        run = HOT_RUN if seq % 2 == 0 or seq % 3 == 0 else rnd.choice(["r1", "r2", None])
        rcid = HOT_KEY if seq % 3 == 0 else rnd.randrange(1, 60)
        error = rnd.choice([None, None, None, "", "timeout", "HTTP 500"])
        cost = rnd.choice([None, Decimal("0.25"), Decimal("0.10"), Decimal("1.00")])
        fatal = run == "r2" and seq > 850 and rnd.random() < 0.05
        rows.append((seq, run, rcid, rnd.choice(["deep", "quick", None]), error, cost, fatal, rnd.randrange(0, 4),
                     (base + timedelta(seconds=seq * 7)).isoformat()))
    rows.append((901,) + rows[-1][1:])  # a repeated line under a new line number
    schema = ("seq long, run_id string, rcid long, preset string, error string, cost_usd decimal(18,8), "
              "fatal boolean, findings_count int, timestamp string")
    return rows, spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def caps(spark):
    return spark.createDataFrame([(HOT_RUN, Decimal("60")), ("r1", None), ("r2", Decimal("5"))],
                                 "run_id string, cap_usd decimal(18,8)")


def cutoff_by_python(rows, caps, count_failed):
    out = {}
    by_run = {}
    for r in sorted(rows):
        if r[1] is not None:
            by_run.setdefault(r[1], []).append(r)
    for run, lines in by_run.items():
        spent, fatal_before, blocked_once = Decimal(0), False, False
        for seq, _, _, _, error, cost, fatal, _, _ in lines:
            blocked = fatal_before or (caps.get(run) is not None and spent >= caps[run])
            blocked_once = blocked_once or blocked
            out[seq] = (spent, not blocked_once)
            if count_failed or is_ok(error):
                spent += cost or Decimal(0)
            fatal_before = fatal_before or bool(fatal)
    return out


@pytest.mark.parametrize("width,parts,count_failed", [(7, 5, False), (64, 3, True), (1 << 20, 1, False)])
def test_budget_cutoff_with_a_hot_run(attempts, caps, width, parts, count_failed):
    rows, df = attempts
    cap_map = {r.run_id: r.cap_usd for r in caps.collect()}
    want = cutoff_by_python(rows, cap_map, count_failed)
    got = budget_cutoff(df.repartition(parts), caps, count_failed_cost=count_failed, width=width).collect()
    assert {r.seq: (r.spent_before, r.admitted) for r in got} == want
    hot = [r.admitted for r in got if r.run_id == HOT_RUN]
    assert len(hot) * 2 > len(got) and any(hot) and not all(hot)


def test_running_progress_with_a_hot_run(attempts):
    rows, df = attempts
    want, totals = {}, {}
    for seq, run, _, _, error, cost, _, n, _ in sorted(rows):
        if run is None:
            continue
        t = totals.setdefault(run, [0, 0, Decimal(0), 0])
        t[0] += 1
        t[1] += 0 if is_ok(error) else 1
        t[2] += (cost or Decimal(0)) if is_ok(error) else Decimal(0)
        t[3] += n if is_ok(error) else 0
        want[seq] = tuple(t)
    got = running_progress(df.repartition(4), width=11).collect()
    assert {r.seq: (r.processed, r.errors, r.spend, r.findings) for r in got} == want


@pytest.mark.parametrize("parts", [1, 6])
def test_best_and_last_rows_with_a_hot_key(attempts, parts):
    rows, df = attempts
    best, last = {}, {}
    for seq, _, rcid, preset, error, *_ in sorted(rows):
        k = (rcid, preset)
        last[k] = seq
        if k not in best or is_ok(error) or not is_ok(best[k][1]):
            best[k] = (seq, error)
    d = df.repartition(parts)
    got_best = {(r.rcid, r.preset): r.seq for r in best_attempt(d).collect()}
    got_last = {(r.rcid, r.preset): r.seq for r in last_per_key(d, ["rcid", "preset"]).collect()}
    assert got_best == {k: v[0] for k, v in best.items()}
    assert got_last == last
    assert any(p is None for _, p in last)
    assert sum(1 for r in rows if r[2] == HOT_KEY) * 3 >= len(rows)


def test_exact_median_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = [("hot", float(rnd.randrange(0, 500)) / 100) for _ in range(700)]
    rows += [("cold", float(rnd.randrange(0, 50)) / 10) for _ in range(301)]
    rows += [("hot", None), ("cold", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", bucket_width=0.05).collect()}
    want = {g: statistics.median([v for k, v in rows if k == g and v is not None]) for g in ("hot", "cold")}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g])


def test_rate_audit_with_a_burst(spark):
    rnd = random.Random(3)
    calls = []
    for i in range(600):
        service = "search" if i % 3 else rnd.choice(["score", "site"])
        second = rnd.randrange(0, 300) if service == "search" else rnd.randrange(0, 3600)
        calls.append((i + 1, service, second))
    calls.append((601, "search", calls[1][2]))  # a tie in time with an earlier search call
    df = spark.createDataFrame(calls, "call_id long, service string, sec long").withColumn(
        "started_at", F.timestamp_seconds("sec")).repartition(4)
    got = {r.call_id: (r.in_window, r.gap_s, r.breach) for r in rate_audit(df, limit=20, bucket_s=120).collect()}
    want = {}
    for service in {c[1] for c in calls}:
        mine = sorted((sec, cid) for cid, s, sec in calls if s == service)
        for i, (sec, cid) in enumerate(mine):
            n = sum(1 for t, _ in mine if sec - 60 < t <= sec)
            gap = None if i == 0 else float(sec - mine[i - 1][0])
            want[cid] = (n, gap, n > 20)
    assert got == want


def test_components_with_hubs(spark):
    """Two hubs of thousands of neighbours, as smallest and as largest node, beside a path, loops and repeats."""
    links = [(1, i) for i in range(10, 3000)] + [(90_000, i) for i in range(5000, 8000)]
    links += [(i, i + 1) for i in range(20_000, 20_009)] + [(4, 4), (10, 1), (None, 7), (2999, 7999)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    want = {i: 1 for i in [1, 90_000, *range(10, 3000), *range(5000, 8000)]} | {i: 20_000 for i in range(20_000, 20_010)}
    assert found == want
