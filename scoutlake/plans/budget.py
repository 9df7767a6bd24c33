"""Spending a research budget where it finds most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.operators import attempts, selection
from scoutlake.operators.ordered import positions
from scoutlake.plans.common import load

BUDGET_PER_COMPANY = 4000 / 9420  # USD: what the first whole campaign had
PRIORITIES = (5, 4)

#: A preset on offer for a priority: name, expected cost and expected findings per company.
Offer = tuple[str | None, float, float]


def best_steps(offers: list[Offer]) -> list[Offer]:
    """Offers worth taking, from nothing upwards, each step gaining less per dollar than the one before.

    These are the corners of the upper edge of all mixtures of offers; any other offer is beaten by a mixture."""
    steps: list[Offer] = [(None, 0.0, 0.0)]
    for offer in sorted(offers, key=lambda o: (o[1], -o[2])):
        if offer[2] <= steps[-1][2]:
            continue
        while len(steps) > 1 or steps[-1][1] == offer[1]:
            if steps[-1][1] == offer[1]:  # a free offer replaces doing nothing
                steps.pop()
                break
            (_, c0, f0), (_, c1, f1) = steps[-2:]
            if (f1 - f0) * (offer[1] - c1) > (offer[2] - f1) * (c1 - c0):
                break
            steps.pop()
        steps.append(offer)
    return steps


def plan_budget(companies: dict[int, int], offers: dict[int, list[Offer]], budget: float) -> dict[int, list[tuple[int, Offer]]]:
    """How many companies of each priority get which offer.

    ``companies`` counts them per priority.  Steps up are bought in order of findings per dollar until the next one
    doesn't fit for all companies of its priority; of those as many as possible still get it.  No plan within the
    budget finds more than this one and one more company could."""
    steps = {p: best_steps(offers.get(p, [])) for p in companies}
    plan = {p: [(n, steps[p][0])] for p, n in companies.items()}
    left = budget - sum(n * steps[p][0][1] for p, n in companies.items())
    ups = [(p, a, b) for p in companies for a, b in zip(steps[p], steps[p][1:])]
    for p, a, b in sorted(ups, key=lambda up: -(up[2][2] - up[1][2]) / (up[2][1] - up[1][1])):
        fits = min(companies[p], int(left * (1 - 1e-12) / (b[1] - a[1])))
        plan[p] = [(fits, b), (companies[p] - fits, a)]
        left -= fits * (b[1] - a[1])
        if fits < companies[p]:
            break
    return plan


def budget_plan(spark: SparkSession, tables_dir: str, budget_per_company: float = BUDGET_PER_COMPANY) -> DataFrame:
    """Which open candidates to research under which preset, so that the budget buys as many findings as possible.

    Past attempts give each preset's mean cost and findings per priority.  The plan is made from these few
    figures and the number of companies; then companies are numbered within their priority and take their preset from it."""
    scores, companies, log = load(spark, tables_dir, "score_log", "companies", "research_log")
    done = log.filter(attempts.ok("error"))
    waiting = selection.select_candidates(scores, companies).filter(F.col("research_priority_score").isin(*PRIORITIES)).join(
        done.select("rcid").distinct(), "rcid", "left_anti").select("rcid", F.col("research_priority_score").alias("priority"))
    means = done.filter(F.col("priority").isin(*PRIORITIES) & F.col("cost_usd").isNotNull()).groupBy("priority", "preset").agg(
        F.avg(F.col("cost_usd").cast("double")).alias("cost"), F.avg(F.coalesce(F.array_size("findings"), F.lit(0))).alias("findings"))
    # One row per priority and preset.
    offers: dict[int, list[Offer]] = {}
    for row in means.collect():
        offers.setdefault(row["priority"], []).append((row["preset"], row["cost"], row["findings"]))
    counts = {r["priority"]: r["count"] for r in waiting.groupBy("priority").count().collect()}
    shares = []
    for priority, parts in plan_budget(counts, offers, budget_per_company * sum(counts.values())).items():
        first = 1
        for n, (preset, cost, findings) in parts:
            shares.append((priority, first, first + n, preset, cost, findings))
            first += n
    plan = spark.createDataFrame(shares, "p int, first long, end long, preset string, expected_cost double, expected_findings double")
    placed = positions(waiting, ["rcid"], ["priority"], name="place", width=1 << 16)
    mine = (F.col("priority") == F.col("p")) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("end"))
    return placed.join(F.broadcast(plan), mine).select("rcid", "priority", "preset", "expected_cost", "expected_findings")
