"""Streaming jobs: the findings table, the search pass and run progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoutlake import schemas
from scoutlake.operators.attempts import ok
from scoutlake.plans.research import read_snapshot_findings, upsert_best_attempts
from scoutlake.sources.store import Store


def _writer(stream: DataFrame, checkpoint: str, fn, available_now: bool, output_mode: str = "append"):
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")


def stream_findings(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, mode: str = "best",
                    available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the findings table current while research attempts arrive.

    ``best``: a best-attempt snapshot and its findings rows, merged per batch
    (a success arriving after a failure replaces the failure's rows; merging a
    replayed batch again changes nothing).  ``append``: the flattened rows of
    every attempt, one folder per batch id, so a replay overwrites itself."""
    reader = spark.readStream.schema(schemas.RESEARCH_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def best(batch: DataFrame, batch_id: int) -> None:
        upsert_best_attempts(spark, batch, out_dir)

    def append(batch: DataFrame, batch_id: int) -> None:
        from scoutlake.plans.exports import PRODUCTION_LAYOUT, finding_rows

        rows = finding_rows(batch, PRODUCTION_LAYOUT).withColumn("rcid", F.col("company_id"))
        rows.write.mode("overwrite").parquet(f"{out_dir}/append/batch={batch_id}")

    if mode not in ("best", "append"):
        raise ValueError("mode is 'best' or 'append'")
    return _writer(stream, checkpoint, best if mode == "best" else append, available_now).start()


def read_findings(spark: SparkSession, out_dir: str, mode: str = "best") -> DataFrame:
    """The current findings table of ``stream_findings``."""
    if mode == "best":
        return read_snapshot_findings(spark, out_dir).withColumn("rcid", F.col("company_id"))
    return spark.read.parquet(f"{out_dir}/append")


def stream_enrich(spark: SparkSession, source_dir: str, base_log: DataFrame, calls: DataFrame, log_dir: str,
                  checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the search pass on company lines as they arrive and append to the
    search log of the store in ``log_dir``.  Each batch skips keys already in the log (the base
    table or any earlier batch, including a batch written before a crash), so no key is
    processed twice across restarts.  It looks them up in the store's key index, which takes in the base
    table once, and reads only the parts of the index that can hold its keys.  A key is searched with its first line, also when later lines of it
    arrive in the same batch, so the result doesn't depend on the batching."""
    from scoutlake.functions.text import digits_key
    from scoutlake.plans.screening import search_rows

    reader = spark.readStream.schema(schemas.COMPANIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        store = Store(spark, log_dir)
        store.index_lines("search_log", base_log)
        first = batch.groupBy(digits_key("rcid").alias("rcid")).agg(F.min("seq").alias("seq"))
        done = store.key_index("search_log", first)
        rows = search_rows(batch.join(first.select("seq"), "seq", "left_semi"), done, calls, start=store.last_seq("search_log") + 1)
        store.append("search_log", rows)

    return _writer(stream, checkpoint, batch_fn, available_now).start()


def stream_progress(spark: SparkSession, source_dir: str, params: DataFrame, out_dir: str, checkpoint: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Live totals per run and priority from a stream of research attempts,
    kept in Spark's checkpointed aggregation state, with run-level spend, cap
    and fatal flags recomputed from the updated totals after each batch."""
    reader = spark.readStream.schema(schemas.RESEARCH_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    s = reader.parquet(source_dir).filter(F.col("run_id").isNotNull())
    okc = ok("error")
    totals = s.groupBy("run_id", "priority").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(okc).alias("successful"),
        F.count_if(~okc).alias("errors"),
        F.coalesce(F.sum(F.when(okc, F.col("findings_count"))), F.lit(0)).cast("long").alias("findings"),
        F.coalesce(F.sum(F.when(okc, F.col("cost_usd"))), F.lit(0)).cast("decimal(28,8)").alias("cost_total"),
        F.bool_or(F.coalesce(F.col("fatal"), F.lit(False))).alias("_fatal"),
    )
    caps = params.select("run_id", F.col("cap_usd").alias("_cap"))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        progress_table(batch, caps).write.mode("overwrite").parquet(f"{out_dir}/progress")

    return _writer(totals, checkpoint, batch_fn, available_now, output_mode="complete").start()


def progress_table(totals: DataFrame, caps: DataFrame) -> DataFrame:
    """Per (run, priority) totals with run-level spend, cap and fatal flags."""
    run = totals.groupBy("run_id").agg(
        F.sum("cost_total").cast("decimal(28,8)").alias("run_cost"), F.bool_or("_fatal").alias("fatal_seen"))
    j = totals.join(run, "run_id", "inner").join(caps, "run_id", "left")
    return j.select(
        "run_id", "priority", "processed", "successful", "errors", "findings", "cost_total", "run_cost",
        F.coalesce(F.col("_cap").isNotNull() & (F.col("run_cost") >= F.col("_cap")), F.lit(False)).alias("cap_reached"),
        "fatal_seen",
    )


def read_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/progress")

