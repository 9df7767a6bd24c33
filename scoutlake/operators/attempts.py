"""Attempt logs: success tests, best and last rows per key, resume sets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutlake.functions.text import is_empty_text
from scoutlake.operators.ordered import positions


def ok(error: str | Column = "error") -> Column:
    """An attempt succeeded when its error text is null or empty."""
    return is_empty_text(error)


def search_ok(search: str = "search") -> Column:
    """A search attempt succeeded when the search struct exists and its error
    is null or empty."""
    s = F.col(search)
    return s.isNotNull() & is_empty_text(s["error"])


def search_error_empty(search: str = "search") -> Column:
    """The search error is null or empty; a row without a search struct
    passes, as the resume and scoring steps read it."""
    return is_empty_text(F.col(search)["error"])


def _pick(df: DataFrame, keys: Sequence[str], seq: str, prefer: Column | None = None,
          extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``seq`` among those where
    ``prefer`` holds, else among all rows.  ``seq`` must be unique within a key
    (line numbers and call ids are).  ``extra`` adds named aggregates per key.

    The choice is a hash aggregate over narrow (key, seq) rows, combined
    before the shuffle so a key holding a third of all rows costs one row per
    map task; the chosen rows are then fetched with a join on (key, seq),
    which spreads even the hottest key over all partitions by its line
    numbers.  Keys match null-safely, so a null key is a group of its own."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    extra = extra or {}
    aggs = [F.max(seq).alias("_last")]
    if prefer is not None:
        aggs.append(F.max(F.when(prefer, F.col(seq))).alias("_preferred"))
    chosen = F.coalesce(F.col("_preferred"), F.col("_last")) if prefer is not None else F.col("_last")
    picked = df.groupBy(*keys).agg(*aggs, *[c.alias(f"_x_{n}") for n, c in extra.items()]).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], chosen.alias("_picked_seq"), *[f"_x_{n}" for n in extra])
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys], F.col(seq) == F.col("_picked_seq"))
    return df.join(picked, on, "inner").select(
        *keys, *[c for c in rest if c not in extra], *[F.col(f"_x_{n}").alias(n) for n in extra])


def last_per_key(df: DataFrame, keys: Sequence[str], seq: str = "seq") -> DataFrame:
    """The row with the greatest ``seq`` per key, whatever its status."""
    return _pick(df, keys, seq)


def best_attempt(log: DataFrame, keys: Sequence[str] = ("rcid", "preset"), seq: str = "seq") -> DataFrame:
    """One attempt per key: the latest success, else the latest failure.

    Adds ``ok`` and ``first_seq`` (the key's first line, which gives the order
    in which keys appeared).  Applying it to its own output changes nothing."""
    with_ok = log.withColumn("ok", ok("error")) if "ok" not in log.columns else log
    first = F.min("first_seq") if "first_seq" in log.columns else F.min(seq)
    return _pick(with_ok, keys, seq, prefer=F.col("ok"), extra={"first_seq": first})


def key_status(log: DataFrame, key: str = "rcid", success: Column | None = None) -> DataFrame:
    """Per key: whether it ever succeeded, ever failed, and its attempt count.
    A key retried after a failure has both flags on one row."""
    s = success if success is not None else search_ok()
    return log.groupBy(key).agg(
        F.bool_or(s).alias("ever_ok"), F.bool_or(~s).alias("ever_failed"), F.count(F.lit(1)).alias("attempts")
    )


def pending_work(inputs: DataFrame, log: DataFrame, key: str = "rcid", success: Column | None = None,
                 retry_errors: bool = False) -> DataFrame:
    """Inputs without an attempt in the log; with ``retry_errors``, inputs
    without a successful attempt.  The resume set of a pass."""
    done = log.filter(success) if retry_errors and success is not None else log
    return inputs.join(done.select(key).distinct(), on=key, how="left_anti")


def preset_names(presets: DataFrame, max_presets: int = 10_000) -> list[str]:
    """Names of a preset configuration table (a handful of rows)."""
    names = [r["preset"] for r in presets.select("preset").distinct().limit(max_presets + 1).collect()]
    if len(names) > max_presets:
        raise ValueError("preset table is larger than a configuration table can be")
    return sorted(n for n in names if n is not None)


def with_each_preset(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Repeat every row once per preset name, as a narrow projection."""
    return df.withColumn("preset", F.explode(F.array(*[F.lit(n) for n in names])))


def pending_by_preset(candidates: DataFrame, presets: DataFrame, log: DataFrame) -> DataFrame:
    """(rcid, preset) pairs without a successful attempt; failures stay eligible."""
    pairs = with_each_preset(candidates.select("rcid"), preset_names(presets))
    done = log.filter(ok("error")).select("rcid", "preset").distinct()
    return pairs.join(done, on=["rcid", "preset"], how="left_anti")


def union_logs(*logs: DataFrame, seq: str = "seq", width: int = 1 << 20) -> DataFrame:
    """Concatenate result sets in argument order, keeping duplicates.

    ``union_pos`` is the 1-based position in the concatenation (argument, then
    ``seq``); ``source`` is the argument index."""
    parts = [df.withColumn("source", F.lit(i)) for i, df in enumerate(logs)]
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p, allowMissingColumns=True)
    bucket = F.col("source").cast("long") * F.lit(1 << 40) + F.floor(F.col(seq) / F.lit(width))
    return positions(allr, ["source", seq], bucket=bucket, name="union_pos")
