"""Reports over attempt logs.  The three statistics reports look alike but
count different rows; each follows its own definition below."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutlake.functions.timestamps import parse_iso
from scoutlake.operators.attempts import best_attempt, ok
from scoutlake.operators.stats import exact_median

MONEY_SUM = "decimal(28,8)"


def _ratio(num, den):
    """num / den, 0 when the divisor is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _dec_ratio(num, den, scale):
    """Decimal num / den rounded half up, 0 when undefined."""
    return F.coalesce(F.round(F.try_divide(num.cast("decimal(38,12)"), den), scale), F.lit(0)).cast("double")


def result_stats(results: DataFrame) -> DataFrame:
    """Statistics overall ('all'), per preset, and per preset and priority
    ('<preset>/p<priority>', null priority as 0), over all attempts.

    Adoption and findings count successful attempts; cost statistics use
    successful attempts with a cost; durations successful attempts."""
    okc = ok("error")
    labels = F.array(
        F.lit("all"), F.col("preset"),
        F.concat(F.col("preset"), F.lit("/p"), F.coalesce(F.col("priority"), F.lit(0)).cast("string")),
    )
    rows = results.select(
        F.explode(labels).alias("group"), okc.alias("_ok"),
        F.col("genai_adoption_found").alias("_ad"), F.col("findings_count").alias("_fc"),
        F.when(okc, F.col("cost_usd")).alias("_cost"), F.when(okc, F.col("duration_seconds")).alias("_dur"),
    )
    agg = rows.groupBy("group").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(~F.col("_ok")).alias("errors"),
        F.count_if(F.col("_ok")).alias("_okn"),
        F.count_if(F.col("_ok") & F.coalesce(F.col("_ad"), F.lit(False))).alias("adoption_found"),
        F.coalesce(F.sum(F.when(F.col("_ok"), F.col("_fc"))), F.lit(0)).cast("long").alias("total_findings"),
        F.avg("_cost").alias("_cavg"),
        F.min("_cost").alias("_cmin"),
        F.max("_cost").alias("_cmax"),
        F.stddev_samp("_cost").alias("_csd"),
        F.sum("_cost").alias("_ctot"),
        F.avg("_dur").alias("_davg"),
    )
    med = exact_median(rows.select("group", "_cost"), ["group"], "_cost")
    j = agg.join(med, "group", "left")

    def money(c, scale):
        return F.coalesce(F.round(F.col(c), scale), F.lit(0)).cast("double")

    return j.select(
        "group", "count", "errors",
        F.round(_ratio(F.col("errors"), F.col("count")), 4).alias("error_rate"),
        "adoption_found",
        F.round(_ratio(F.col("adoption_found"), F.col("_okn")), 4).alias("adoption_rate"),
        "total_findings",
        F.round(_ratio(F.col("total_findings"), F.col("_okn")), 3).alias("avg_findings"),
        money("_cavg", 6).alias("cost_avg"),
        money("median", 6).alias("cost_median"),
        money("_cmin", 6).alias("cost_min"),
        money("_cmax", 6).alias("cost_max"),
        F.coalesce(F.round(F.col("_csd"), 6), F.lit(0.0)).alias("cost_stdev"),
        money("_ctot", 4).alias("cost_total"),
        F.coalesce(F.round(F.col("_davg"), 2), F.lit(0.0)).alias("duration_avg"),
    )


def run_summary(results: DataFrame) -> DataFrame:
    """Run report per priority (as text, 'none' for null) and overall.

    Cost counts successful attempts with null as 0 and its mean divides by
    successes; the hit rate is findings per 100 attempts and may exceed 100."""
    okc = ok("error")
    labels = F.array(F.lit("all"), F.coalesce(F.col("priority").cast("string"), F.lit("none")))
    rows = results.select(
        F.explode(labels).alias("group"), okc.alias("_ok"), F.col("genai_adoption_found").alias("_ad"),
        F.when(okc, F.col("findings_count")).alias("_fc"),
        F.when(okc, F.coalesce(F.col("cost_usd"), F.lit(0).cast("decimal(18,8)"))).alias("_cost"),
        F.col("duration_seconds").alias("_dur"),
    )
    a = rows.groupBy("group").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if("_ok").alias("successful"),
        F.count_if(~F.col("_ok")).alias("errors"),
        F.count_if(F.col("_ok") & F.col("_ad").eqNullSafe(True)).alias("adopters"),
        F.count_if(F.col("_ok") & F.col("_ad").eqNullSafe(False)).alias("non_adopters"),
        F.coalesce(F.sum("_fc"), F.lit(0)).cast("long").alias("findings"),
        F.coalesce(F.sum("_cost"), F.lit(0)).alias("_ctot"),
        F.min("_cost").alias("_cmin"),
        F.max("_cost").alias("_cmax"),
        F.avg("_dur").alias("_dmean"),
    )
    return a.select(
        "group", "processed", "successful", "errors", "adopters", "non_adopters", "findings",
        F.round(F.col("_ctot"), 4).cast("double").alias("cost_total"),
        _dec_ratio(F.col("_ctot"), F.col("successful"), 4).alias("cost_mean"),
        F.coalesce(F.round(F.col("_cmin"), 4), F.lit(0)).cast("double").alias("cost_min"),
        F.coalesce(F.round(F.col("_cmax"), 4), F.lit(0)).cast("double").alias("cost_max"),
        F.round(_ratio(F.col("findings") * 100, F.col("processed")), 1).alias("hit_rate"),
        F.coalesce(F.round(F.col("_dmean"), 1), F.lit(0.0)).alias("duration_mean"),
    )


def experiment_summary(results: DataFrame, budget: float = 4000) -> DataFrame:
    """Per preset and priority, plus a grand total (preset and priority null).

    Cost counts every attempt with a cost, failures included; the total row's
    mean divides by successful attempts and gives how many companies the budget
    affords."""
    okc = ok("error")
    r = results.select(
        "preset", "priority", okc.alias("_ok"), F.col("genai_adoption_found").alias("_ad"),
        F.when(okc, F.col("findings_count")).alias("_fc"), F.col("cost_usd").alias("_cost"),
        F.col("duration_seconds").alias("_dur"),
    )
    a = r.groupingSets([["preset", "priority"], []], "preset", "priority").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("_ok")).alias("errors"),
        F.count_if("_ok").alias("_okn"),
        F.coalesce(F.sum("_cost"), F.lit(0)).alias("_ctot"),
        F.count("_cost").alias("_ncost"),
        F.count_if(F.col("_ok") & F.col("_ad").eqNullSafe(True)).alias("adopters"),
        F.coalesce(F.sum("_fc"), F.lit(0)).cast("long").alias("findings"),
        F.avg("_dur").alias("_dmean"), F.min("_dur").alias("_dmin"), F.max("_dur").alias("_dmax"),
    )
    total = F.col("_gid") > 0
    mean = F.when(total, _ratio(F.col("_ctot"), F.col("_okn"))).otherwise(_ratio(F.col("_ctot"), F.col("_ncost")))
    return a.select(
        "preset", "priority", "rows", "errors",
        F.col("_ctot").cast("double").alias("cost_total"),
        mean.alias("cost_mean"),
        "adopters",
        _ratio(F.col("adopters") * 100, F.col("_okn")).alias("adoption_rate"),
        "findings",
        F.coalesce(F.col("_dmean"), F.lit(0.0)).alias("duration_mean"),
        F.coalesce(F.col("_dmin"), F.lit(0.0)).alias("duration_min"),
        F.coalesce(F.col("_dmax"), F.lit(0.0)).alias("duration_max"),
        F.when(total & (mean > 0), F.floor(F.lit(float(budget)) / mean)).cast("long").alias("affordable"),
    )


def score_distribution(scores: DataFrame, tag: str | None = "v1", exclude_errors: bool = False) -> DataFrame:
    """Count and share of each priority score 5..0 (empty buckets included)
    and the share at 3 or above, in one pass over the scores of a tag.
    Scores outside 0..5 and null scores count only in the total."""
    s = scores if tag is None else scores.filter(F.col("tag") == tag)
    if exclude_errors:
        s = s.filter(ok("error"))
    v = F.col("research_priority_score")
    one = s.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(v.between(3, 5)).alias("top"),
        *[F.count_if(v == k).alias(f"c{k}") for k in range(6)],
    )
    rows = one.select(
        "total", "top",
        F.explode(F.array(*[F.struct(F.lit(k).alias("score"), F.col(f"c{k}").alias("count")) for k in range(5, -1, -1)])).alias("b"),
    )
    return rows.select(
        F.col("b.score").cast("int").alias("score"),
        F.col("b.count").alias("count"),
        (_ratio(F.col("b.count") * 100, F.col("total"))).alias("pct"),
        (_ratio(F.col("top") * 100, F.col("total"))).alias("share_3_plus"),
    )


def budget_projection(results: DataFrame, budget: float = 4000, n5: int = 4400, n4: int = 5000) -> DataFrame:
    """Per preset with a positive mean cost over successful attempts: how many
    companies the budget covers at the mean and median, the cost of all
    priority 5 and of 4 plus 5, and a verdict: 'full', 'p5_plus' (with how many
    priority 4 fit) or 'insufficient'.  Meeting the budget exactly is affordable."""
    c = results.filter(ok("error") & F.col("cost_usd").isNotNull()).select("preset", F.col("cost_usd").cast("decimal(18,8)").alias("cost_usd"))
    sums = c.groupBy("preset").agg(F.sum("cost_usd").alias("_sum"), F.count("*").cast("decimal(12,0)").alias("_n"))
    # Everything is compared and divided as whole multiples of the sum: a mean
    # would be rounded and could turn a budget met exactly into one missed.
    j = sums.join(exact_median(c, ["preset"], "cost_usd"), "preset", "left").filter(F.col("_sum") > 0)
    j = j.withColumn("_budget", F.lit(budget).cast("decimal(16,8)"))
    paid = F.col("_budget") * F.col("_n")
    cost_p5, cost_all = F.col("_sum") * F.lit(n5), F.col("_sum") * F.lit(n4 + n5)
    verdict = F.when(cost_all <= paid, F.lit("full")).when(cost_p5 <= paid, F.lit("p5_plus")).otherwise(F.lit("insufficient"))
    n = F.col("_n").cast("double")
    return j.withColumns({"_paid": paid, "_left": paid - cost_p5}).select(
        "preset",
        (F.col("_sum").cast("double") / n).alias("cost_mean"),
        F.expr("_paid div _sum").alias("by_mean"),
        F.when(F.col("median") != 0, F.floor(F.col("_budget") / F.col("median"))).cast("long").alias("by_median"),
        (cost_p5.cast("double") / n).alias("cost_p5"),
        (cost_all.cast("double") / n).alias("cost_all"),
        verdict.alias("verdict"),
        F.when(verdict == "p5_plus", F.expr("_left div _sum")).alias("extra_p4"),
    )


def work_plan(sample: DataFrame, log: DataFrame, preset: str, unit_cost) -> DataFrame:
    """Dry run per priority: sampled, already done (a success under the
    preset), remaining, and the remaining count times the unit cost."""
    done = log.filter((F.col("preset") == preset) & ok("error")).select("rcid").distinct().withColumn("_done", F.lit(True))
    s = sample.join(done, "rcid", "left")
    a = s.groupBy(F.col("research_priority_score").alias("priority")).agg(
        F.count(F.lit(1)).alias("sampled"), F.count_if(F.coalesce("_done", F.lit(False))).alias("done")
    )
    rem = F.col("sampled") - F.col("done")
    return a.select("priority", "sampled", "done", rem.alias("remaining"),
                    (rem.cast("decimal(20,0)") * unit_cost).cast(MONEY_SUM).alias("est_cost"))


def attempt_totals(results: DataFrame, keys) -> DataFrame:
    """Per key: processed, successful, errors, adopters, findings and
    successful cost (null as 0)."""
    okc = ok("error")
    return results.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(okc).alias("successful"),
        F.count_if(~okc).alias("errors"),
        F.count_if(okc & F.col("genai_adoption_found").eqNullSafe(True)).alias("adopters"),
        F.coalesce(F.sum(F.when(okc, F.col("findings_count"))), F.lit(0)).cast("long").alias("findings"),
        F.coalesce(F.sum(F.when(okc, F.col("cost_usd"))), F.lit(0)).cast(MONEY_SUM).alias("cost_total"),
        F.min(parse_iso("timestamp")).alias("first_attempt"),
    )


def run_manifest(results: DataFrame, params: DataFrame) -> DataFrame:
    """One row per run: its parameters and the totals of the attempts it wrote
    (zeros and a null first attempt when it wrote none)."""
    t = attempt_totals(results.filter(F.col("run_id").isNotNull()), ["run_id"])
    j = params.join(t, "run_id", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "run_id", "mode", "preset", "per_priority", "cap_usd", "started_at",
        *[F.coalesce(c, zero).alias(c) for c in ("processed", "successful", "errors", "adopters", "findings")],
        F.coalesce("cost_total", F.lit(0).cast(MONEY_SUM)).alias("cost_total"),
        "first_attempt",
    )


def tool_usage_by_function(results: DataFrame) -> DataFrame:
    """How often each tool is reported per business function, over the best
    attempt per company and preset that succeeded with adoption."""
    from scoutlake.functions.text import is_blank, strip_ws
    best = best_attempt(results.select("rcid", "preset", "seq", "error", "genai_adoption_found", "findings"))
    best = best.filter(F.col("ok") & F.col("genai_adoption_found").eqNullSafe(True))
    f = best.select("rcid", F.explode("findings").alias("f")).select(
        "rcid", F.col("f.business_function").alias("business_function"), strip_ws(F.col("f.AI_tool_used")).alias("tool")
    ).filter(~is_blank("tool"))
    return f.groupBy("business_function", "tool").agg(
        F.count(F.lit(1)).alias("findings"), F.count_distinct("rcid").alias("companies")
    )


def review_sample(results: DataFrame, n: int = 10) -> DataFrame:
    """Examples for review: per company its successful attempt with the most
    findings (ties to the earlier line) and that attempt's first finding; the
    top n by findings, then line order."""
    r = results.filter(ok("error") & (F.coalesce(F.size("findings"), F.lit(0)) > 0)).select(
        "rcid", "seq", "preset", F.size("findings").alias("findings"), F.get(F.col("findings"), 0).alias("first")
    )
    per = r.groupBy("rcid").agg(
        F.max_by(F.struct("seq", "preset", "findings", "first"), F.struct(F.col("findings"), -F.col("seq"))).alias("b")
    ).select("rcid", "b.*")
    top = per.orderBy(F.col("findings").desc(), F.col("seq")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("findings").desc(), F.col("seq"))).cast("int").alias("review_rank"),
        "seq", "rcid", "preset", F.col("findings").cast("int").alias("findings"),
        F.col("first.AI_tool_used").alias("AI_tool_used"), F.col("first.evidence_description").alias("evidence_description"),
    )
