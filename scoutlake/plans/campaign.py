"""A whole campaign: search, score, choose candidates, research, and refresh the findings.

The steps share one store.  Each step's rows and the note that it is done become visible together, in one
version of the store, so a campaign that was stopped between or within steps goes on with the first
unfinished one and neither repeats nor loses anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake import schemas
from scoutlake.operators import attempts, selection
from scoutlake.plans.common import load
from scoutlake.plans.exports import PRODUCTION_LAYOUT, finding_rows
from scoutlake.plans.research import new_run_id, research_rows
from scoutlake.plans.screening import score_rows, search_rows
from scoutlake.session import work_dir
from scoutlake.sources.store import Store

PRESET = "deep"
LAST_STEP = "manifest"
RUNS = ("run_id string, preset string, finished_at timestamp, searched long, scored long, attempted long, adopters long,"
        " cost_usd decimal(28,8)")


def candidate_snapshot(scores: DataFrame, companies: DataFrame) -> DataFrame:
    return selection.order_queue(selection.select_candidates(scores, companies)).select(
        "rcid", "name", "homepage_url", "short_description", F.col("priority").alias("research_priority_score"),
        "online_presence_score", "category_list", "queue_rank")


def unfinished_run(store: Store) -> str | None:
    """The campaign that was begun last, if it hasn't reached its last step."""
    runs: dict[str, set[str]] = {}
    for name in store.steps():
        run, step = name.rsplit("/", 1)
        runs.setdefault(run, set()).add(step)
    return next((run for run, steps in reversed(runs.items()) if LAST_STEP not in steps), None)


def research_campaign(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Runs the search, score, candidate, research and findings steps over the tables and all that earlier
    campaigns in ``store_dir`` (a new folder below ``spark.checkpoint.dir`` by default) appended.

    The store then holds the appended lines of the three logs, ``candidates``, ``findings`` (production layout) and one row
    per campaign in ``runs``.  Returns the companies for which this campaign appended a line: which steps did, their
    priority as candidates, whether their best attempt found adoption, and what this campaign paid for them."""
    companies, calls, presets = load(spark, tables_dir, "companies", "provider_calls", "presets")
    store = Store(spark, store_dir or work_dir(spark, "campaign"))
    run_id = unfinished_run(store) or new_run_id("campaign")

    def whole(log: str) -> DataFrame:
        names = schemas.TABLES[log].fieldNames()
        return load(spark, tables_dir, log).select(*names).unionByName(store.read(log, schemas.TABLES[log]))

    def step(name: str, table: str, rows) -> DataFrame:
        """The rows of a step: as written before, or made, written and marked as done now."""
        written = store.step(f"{run_id}/{name}")
        if written is None:
            write = store.append if table in schemas.TABLES else store.replace
            written = write(table, rows(), step=f"{run_id}/{name}")
        return written

    searched = step("search", "search_log", lambda: search_rows(companies, whole("search_log"), calls))
    scored = step("score", "score_log", lambda: score_rows(whole("search_log"), whole("score_log"), calls))
    candidates = step("candidates", "candidates", lambda: candidate_snapshot(whole("score_log"), companies))
    tried = step("research", "research_log", lambda: research_rows(
        whole("score_log"), companies, whole("research_log"), calls, presets, run_id, PRESET))
    best = attempts.best_attempt(whole("research_log"))
    step("findings", "findings", lambda: finding_rows(best.drop("ok", "first_seq"), PRODUCTION_LAYOUT))

    flag = lambda rows, name, *more: rows.select("rcid", F.lit(True).alias(name), *more)
    touched = flag(searched, "searched").join(flag(scored, "scored"), "rcid", "full").join(
        flag(tried, "attempted", F.col("cost_usd").alias("new_cost_usd")), "rcid", "full")
    adopted = best.filter(F.col("preset") == PRESET).select("rcid", F.col("genai_adoption_found").alias("adopted"))
    result = touched.join(candidates.select("rcid", F.col("research_priority_score").alias("priority")), "rcid", "left").join(
        adopted, "rcid", "left").select(
        "rcid", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("searched", "scored", "attempted")], "priority",
        F.coalesce("adopted", F.lit(False)).alias("adopted"), "new_cost_usd")
    counts = [F.count_if(c).alias(c) for c in ("searched", "scored", "attempted")]
    summary = result.agg(*counts, F.count_if(F.col("attempted") & F.col("adopted")).alias("adopters"), F.sum("new_cost_usd").alias("cost_usd"))
    earlier = store.read("runs", RUNS)
    step(LAST_STEP, "runs", lambda: earlier.unionByName(summary.select(
        F.lit(run_id).alias("run_id"), F.lit(PRESET).alias("preset"), F.current_timestamp().alias("finished_at"), "*")))
    return result
