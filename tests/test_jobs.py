"""Jobs with write steps: resume, round trips, snapshots and streams."""

import json
import os

from pyspark.sql import functions as F
from scoutlake.operators import attempts
from scoutlake.plans import analytics, exports, research
from scoutlake.plans.common import load
from scoutlake.streaming import jobs
from tests.conftest import data_dir


def test_research_pass_respects_cap_and_resume(spark, out_dir):
    d = data_dir("0.01")
    log = f"{out_dir}/log"
    capped = research.research_pass(spark, d, preset="deep", cap_usd=0.0, log_dir=f"{out_dir}/capped")
    assert capped.count() <= 1
    first = research.research_pass(spark, d, preset="deep", log_dir=log).collect()
    again = research.research_pass(spark, d, preset="deep", log_dir=log).collect()
    ok_keys = {r.rcid for r in first if not r.error}
    assert not ok_keys & {r.rcid for r in again}


def test_upsert_equals_best_attempt(spark, out_dir):
    log = load(spark, data_dir("0.01"), "research_log")
    snap = f"{out_dir}/snap"
    research.upsert_best_attempts(spark, log.filter("seq % 3 = 0"), snap)
    research.upsert_best_attempts(spark, log.filter("seq % 3 <> 0"), snap)
    research.upsert_best_attempts(spark, log.filter("seq % 3 <> 0"), snap)
    got = research.read_snapshot(spark, snap).select("rcid", "preset", "seq")
    want = attempts.best_attempt(log).select("rcid", "preset", "seq")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    f = research.read_snapshot_findings(spark, snap)
    assert f.count() == exports.findings_export(spark, data_dir("0.01")).count()


def test_folding_keeps_a_snapshot_and_small_batches_write_little(spark, out_dir):
    log = load(spark, data_dir("0.01"), "research_log")
    research.upsert_best_attempts(spark, log, out_dir)
    size = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(f"{out_dir}/{research.BEST}") for f in files)
    before, rows = size(), sorted(map(repr, research.read_snapshot(spark, out_dir).collect()))
    research.upsert_best_attempts(spark, log.orderBy("seq").limit(1), out_dir)
    assert size() - before < before / 3
    assert sorted(map(repr, research.read_snapshot(spark, out_dir).collect())) == rows
    research.fold_snapshot(spark, out_dir)
    research.upsert_best_attempts(spark, log.filter("seq % 7 = 0"), out_dir)
    assert sorted(map(repr, research.read_snapshot(spark, out_dir).collect())) == rows


def _split_write(df, path, parts=4):
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    k = F.floor((F.col("seq") - lo) * parts / (hi - lo + 1))
    for i in range(parts):
        yield lambda i=i: df.filter(k == i).coalesce(1).write.mode("append").parquet(path)


def test_stream_findings_restart_equals_batch(spark, out_dir):
    d = data_dir("0.001")
    log = load(spark, d, "research_log")
    src, out, chk = f"{out_dir}/src", f"{out_dir}/out", f"{out_dir}/chk"
    writes = list(_split_write(log, src))
    for w in writes[:2]:
        w()
    jobs.stream_findings(spark, src, out, chk, max_files_per_trigger=1).awaitTermination()
    for w in writes[2:]:
        w()
    jobs.stream_findings(spark, src, out, chk, max_files_per_trigger=1).awaitTermination()
    got = jobs.read_findings(spark, out).select("seq", "finding_pos")
    want = exports.findings_export(spark, d).select("seq", "finding_pos")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_progress_equals_batch_totals(spark, out_dir):
    d = data_dir("0.01")
    log, params = load(spark, d, "research_log", "run_params")
    src, out, chk = f"{out_dir}/src", f"{out_dir}/out", f"{out_dir}/chk"
    for w in _split_write(log, src):
        w()
        jobs.stream_progress(spark, src, params, out, chk).awaitTermination()
    got = {(r.run_id, r.priority): (r.processed, r.successful) for r in jobs.read_progress(spark, out).collect()}
    ok = attempts.ok("error")
    want = log.filter(F.col("run_id").isNotNull()).groupBy("run_id", "priority").agg(
        F.count(F.lit(1)).alias("p"), F.count_if(ok).alias("s")).collect()
    assert got == {(r.run_id, r.priority): (r.p, r.s) for r in want}


def test_report_files_written(spark, out_dir):
    d = data_dir("0.001")
    stats = analytics.results_analysis(spark, d, out_dir=out_dir)
    back = spark.read.option("header", "true").csv(f"{out_dir}/group_stats")
    assert back.columns == analytics.GROUP_STATS_LAYOUT and back.count() == stats.count()
    assert spark.read.option("header", "true").csv(f"{out_dir}/review_sample").count() <= 10
    analytics.validate_companies(spark, d, out_dir=out_dir)
    rejects = spark.read.parquet(f"{out_dir}/rejected_companies")
    assert set(rejects.columns) == {"seq", "rcid", "name", "reasons"}
    first = analytics.run_manifest(spark, d, runs_dir=f"{out_dir}/runs").count()
    analytics.run_manifest(spark, d, runs_dir=f"{out_dir}/runs")
    assert spark.read.parquet(f"{out_dir}/runs/batch-*").count() == 2 * first


def test_research_waves_call_each_request_once(spark, out_dir):
    from scoutlake.plans.research import research_waves

    calls = spark.sparkContext.accumulator(0)

    def provider(req):  # a stand-in research service that counts its calls, made up for the test
        calls.add(1)
        answer = {"genai_adoption_found": False, "findings": [], "no_finding_reason": "no_evidence"}
        body = {"id": f"r{req['rcid']}", "status": "completed", "output_text": json.dumps(answer),
                "usage": {"input_tokens": 1, "output_tokens": 1, "total_tokens": 2, "cost": {"total_cost": 0.1}}}
        return {"status": 200, "body": json.dumps(body)}

    queue = spark.range(1, 13).select(
        F.col("id").alias("rcid"), F.lit("deep").alias("preset"), F.lit(4).alias("priority"),
        F.concat(F.lit("c"), F.col("id")).alias("name"), F.lit(None).cast("string").alias("homepage_url"),
        F.lit(None).cast("string").alias("short_description"), F.col("id").alias("queue_rank"))
    got = research_waves(spark, queue, provider, f"{out_dir}/log", "run1", {"deep": "strict"}, cap_usd=None,
                         unit_cost_max=0.1, wave_max=5, partitions=3)
    got.collect()
    got.count()
    assert got.count() == 12 and calls.value == 12


def test_research_waves_stop_at_cap_and_fatal(spark, out_dir):
    from scoutlake.plans.research import research_waves

    def provider(req):  # a stand-in research service, made up for the test
        if req["rcid"] == 9:
            return {"status": 401, "error": "http_error: 401"}
        answer = {"genai_adoption_found": True, "findings": [{"finding_id": 1, "AI_tool_used": "T"}]}
        body = {"id": f"r{req['rcid']}", "status": "completed", "output_text": json.dumps(answer),
                "usage": {"input_tokens": 1, "output_tokens": 1, "total_tokens": 2, "cost": {"total_cost": 0.1}}}
        return {"status": 200, "body": json.dumps(body)}

    queue = spark.range(1, 21).select(
        F.col("id").alias("rcid"), F.lit("deep").alias("preset"), F.lit(5).alias("priority"),
        F.concat(F.lit("c"), F.col("id")).alias("name"), F.lit(None).cast("string").alias("homepage_url"),
        F.lit(None).cast("string").alias("short_description"), F.col("id").alias("queue_rank"))
    got = research_waves(spark, queue, provider, f"{out_dir}/log", "run1", {"deep": "strict"}, cap_usd=0.35,
                         unit_cost_max=0.1, partitions=2)
    assert sorted(r.rcid for r in got.collect()) == [1, 2, 3, 4]
    assert all(r.findings_count == 1 and not r.error for r in got.collect())
    fatal = research_waves(spark, queue.filter("rcid >= 8"), provider, f"{out_dir}/log2", "run2",
                           {"deep": "strict"}, cap_usd=None, unit_cost_max=0.1, wave_max=2)
    assert sorted(r.rcid for r in fatal.collect()) == [8, 9]
