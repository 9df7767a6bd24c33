"""Running totals and positions in line order without a single-task window.

A window ordered over a whole table (or over one very large run) would put
every row in one task.  Instead rows are cut into order-preserving buckets:
totals per bucket are computed with a grouped aggregate, turned into offsets by
a window over the (small) bucket table, and joined back; the exact running
value is then the offset plus a window inside each bucket.  Each task holds at
most one bucket, whatever the skew of the partition key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, offset: Column, within: Column) -> Column:
    if kind == "sum":
        return F.coalesce(offset, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "max":
        return F.greatest(offset, within)
    return F.least(offset, within)


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def running(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, tuple[str, Column]],
    bucket: Column | None = None,
    width: int = DEFAULT_WIDTH,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per partition in ``order_by`` order.

    ``measures`` maps an output name to (kind, expression) with kind 'sum',
    'max' or 'min'.  ``inclusive`` counts the current row; otherwise only the
    rows before it.  ``bucket`` must be non-decreasing in the order; by default
    it is ``floor(first order column / width)``, which suits line numbers.
    Null measures count as 0 in sums and are skipped by max and min.
    """
    partition_by, order_by = list(partition_by), list(order_by)
    b = bucket if bucket is not None else F.floor(F.col(order_by[0]) / F.lit(width))
    d = df.withColumn("_bkt", b)
    for name, (_, expr) in measures.items():
        d = d.withColumn(f"_m_{name}", expr)
    keys = partition_by + ["_bkt"]

    totals = d.groupBy(*keys).agg(*[_AGG[k](f"_m_{n}").alias(f"_t_{n}") for n, (k, _) in measures.items()])
    before = Window.partitionBy(*partition_by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        *[_AGG[k](f"_t_{n}").over(before).alias(f"_o_{n}") for n, (k, _) in measures.items()],
    )
    cond = reduce(lambda a, c: a & c, [d[k].eqNullSafe(offsets[f"_k_{k}"]) for k in keys])
    joined = d.join(offsets, cond, "inner").drop(*[f"_k_{k}" for k in keys])

    upto = Window.unboundedPreceding, (Window.currentRow if inclusive else -1)
    w = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*upto)
    out = joined
    for n, (k, _) in measures.items():
        out = out.withColumn(n, _combine(k, F.col(f"_o_{n}"), _AGG[k](f"_m_{n}").over(w)))
    return out.drop("_bkt", *[f"_m_{n}" for n in measures], *[f"_o_{n}" for n in measures])


def positions(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    bucket: Column | None = None,
    width: int = DEFAULT_WIDTH,
    name: str = "position",
) -> DataFrame:
    """1-based row position in ``order_by`` order (per partition), computed by
    buckets rather than one global window.  The order must be total."""
    return running(
        df, partition_by, order_by, {name: ("sum", F.lit(1).cast("long"))}, bucket=bucket, width=width
    )


def budget_cutoff(attempts: DataFrame, params: DataFrame, count_failed_cost: bool = False,
                  width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per run in line order: spend before each attempt and whether it was
    admitted.  An attempt is admitted while every earlier one was, the spend
    before it is below the run's cap (no cap: unlimited) and no earlier attempt
    was fatal, so the first row, the row reaching the cap and a fatal row are
    all admitted.

    Spend and fatal flags are bucketed running totals; the first blocked line
    per run is a grouped minimum, so no run is ever held in one task."""
    from scoutlake.operators.attempts import ok

    rows = attempts.filter(F.col("run_id").isNotNull()).select("seq", "run_id", "cost_usd", "error", "fatal")
    cost = F.coalesce(F.col("cost_usd"), F.lit(0).cast("decimal(18,8)"))
    if not count_failed_cost:
        cost = F.when(ok("error"), cost).otherwise(F.lit(0).cast("decimal(18,8)"))
    r = running(
        rows, ["run_id"], ["seq"],
        {"spent_before": ("sum", cost), "_fatal_before": ("max", F.coalesce(F.col("fatal"), F.lit(False)).cast("int"))},
        width=width, inclusive=False,
    )
    caps = params.select("run_id", F.col("cap_usd").alias("_cap")).dropDuplicates(["run_id"])
    r = r.join(caps, "run_id", "left")
    blocked = (F.coalesce(F.col("_fatal_before"), F.lit(0)) > 0) | (
        F.col("_cap").isNotNull() & (F.col("spent_before") >= F.col("_cap"))
    )
    r = r.withColumn("_blocked", blocked)
    out_cols = [F.col("seq"), F.col("run_id"), F.col("spent_before").cast("decimal(28,8)").alias("spent_before")]
    first_block = r.filter("_blocked").groupBy("run_id").agg(F.min("seq").alias("_first_block"))
    out = r.join(first_block, "run_id", "left")
    admitted = F.col("_first_block").isNull() | (F.col("seq") < F.col("_first_block"))
    return out.select(*out_cols, admitted.alias("admitted"))


def running_progress(attempts: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """After each attempt of a run (line order): processed, errors, spend and
    findings of successful attempts, elapsed time, throughput and an estimate
    of the time left."""
    from scoutlake.functions.timestamps import parse_iso
    from scoutlake.operators.attempts import ok

    rows = attempts.filter(F.col("run_id").isNotNull())
    okc = ok("error")
    t = F.unix_micros(parse_iso("timestamp"))
    r = running(
        rows.select("seq", "run_id", "error", "cost_usd", "findings_count", "timestamp"), ["run_id"], ["seq"],
        {
            "processed": ("sum", F.lit(1).cast("long")),
            "errors": ("sum", (~okc).cast("long")),
            "spend": ("sum", F.when(okc, F.coalesce(F.col("cost_usd"), F.lit(0).cast("decimal(18,8)"))).otherwise(F.lit(0).cast("decimal(18,8)"))),
            "findings": ("sum", F.when(okc, F.coalesce(F.col("findings_count"), F.lit(0))).otherwise(F.lit(0)).cast("long")),
            "_tmax": ("max", t),
            "_tmin": ("min", t),
        },
        width=width,
    )
    sizes = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("_size"))
    r = r.join(sizes, "run_id", "inner")
    elapsed = (F.col("_tmax") - F.col("_tmin")) / F.lit(1e6)
    remaining = F.col("_size") - F.col("processed")
    return r.select(
        "seq", "run_id", "processed", "errors", F.col("spend").cast("decimal(28,8)").alias("spend"), "findings",
        elapsed.alias("elapsed_s"),
        F.when(elapsed != 0, F.lit(60.0) * F.col("processed") / elapsed).alias("per_minute"),
        remaining.alias("remaining"),
        (elapsed / F.col("processed") * remaining).alias("eta_s"),
    )


def assign_batches(df: DataFrame, size: int = 200, order_by: str = "seq", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Consecutive batches of ``size`` rows in line order; the last may be short."""
    p = positions(df, [order_by], width=width)
    batch = F.floor((F.col("position") - 1) / size)
    return p.select(order_by, "position", batch.alias("batch"), (F.col("position") - batch * size).cast("int").alias("pos_in_batch"))


def rate_audit(calls: DataFrame, limit: int = 5, window_s: int = 60, bucket_s: int = 600,
               per_second: int | None = None) -> DataFrame:
    """Per call: calls of the same service in the trailing window (t - 60 s, t],
    seconds since the previous call (by start, then id) and whether the limit
    was broken, or, with ``per_second``, more calls than that fell in the
    trailing second.

    Each call adds one at its start and takes it off again when it leaves the
    window, so a running sum counts the window's calls in linear time however
    dense they are.  Calls are cut into time buckets per service; each bucket
    also receives the calls of the last ``window_s`` seconds before it, and the
    previous bucket's last call fills the gap of a bucket's first call.  No
    service is ever held in one task."""
    if bucket_s < window_s:
        raise ValueError("bucket_s must be at least window_s")
    us = 1_000_000
    c = calls.select("call_id", "service", F.unix_micros("started_at").alias("_t"))
    c = c.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_s * us)))
    near_next = F.floor((F.col("_t") + F.lit(window_s * us)) / F.lit(bucket_s * us))
    ctx = c.filter(near_next > F.col("_b")).withColumn("_b", near_next).withColumn("_ctx", F.lit(True))
    starts = c.withColumn("_ctx", F.lit(False)).unionByName(ctx).withColumns({
        "_call": F.lit(True), "_window": F.lit(1), "_second": F.lit(1)})

    def leaves(seconds: int, window: int, second: int) -> DataFrame:
        return starts.withColumns({
            "_t": F.col("_t") + seconds * us, "_call": F.lit(False), "_ctx": F.lit(True),
            "_window": F.lit(window), "_second": F.lit(second)})

    events = starts.unionByName(leaves(window_s, -1, 0))
    if per_second is not None:
        events = events.unionByName(leaves(1, 0, -1))
    before = Window.partitionBy("service", "_b").orderBy("_t", "call_id").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("service", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    w = events.select(
        "*",
        F.max(F.when(F.col("_call"), F.col("_t"))).over(before).alias("_prev_t"),
        F.sum("_window").over(upto).alias("in_window"),
        F.sum("_second").over(upto).alias("_in_second"),
    ).filter(~F.col("_ctx"))
    lasts = c.groupBy("service", "_b").agg(F.max("_t").alias("_last"))
    carry = lasts.select(
        "service", "_b",
        F.max("_last").over(Window.partitionBy("service").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    j = w.join(carry, ["service", "_b"], "left")
    gap = (F.col("_t") - F.coalesce(F.col("_prev_t"), F.col("_carry"))) / F.lit(float(us))
    breach = F.col("in_window") > limit
    if per_second is not None:
        breach = breach | (F.col("_in_second") > per_second)
    return j.select("call_id", "service", "in_window", gap.alias("gap_s"), breach.alias("breach"))
