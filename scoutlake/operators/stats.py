"""Exact order statistics without holding a group in one task.

Spark's exact ``median`` buffers every value of a group; the overall group of
a report would then sit in one task.  Here values are first reduced to
(value, multiplicity) pairs, ranked with bucketed running counts, and only the
one or two middle values per group are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutlake.operators.ordered import running


def exact_median(df: DataFrame, group_by: Sequence[str], value: str, bucket_width: float = 0.01) -> DataFrame:
    """Per group, the median of non-null ``value`` (mean of the two middle
    values when the count is even).  Buckets of ``bucket_width`` in value bound
    the rows any one task ranks: for DECIMAL(18,8) money at 0.01 that is at
    most a million distinct values."""
    g = list(group_by)
    if not g:
        raise ValueError("exact_median needs at least one group column")
    hist = df.filter(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.floor(F.col(value).cast("double") / F.lit(bucket_width))
    cum = running(hist, g, [value], {"_cum": ("sum", F.col("_n"))}, bucket=bucket)
    total = hist.groupBy(*g).agg(F.sum("_n").alias("_tot"))
    cond = None
    for c in g:
        e = cum[c].eqNullSafe(total[c])
        cond = e if cond is None else cond & e
    j = cum.join(total, cond, "inner")
    j = j.select(*[cum[c] for c in g], cum[value], cum["_n"], cum["_cum"], total["_tot"])
    lo = F.floor((F.col("_tot") + 1) / 2)
    hi = F.ceil((F.col("_tot") + 1) / 2)
    before = F.col("_cum") - F.col("_n")
    picked = j.filter(((before < lo) & (lo <= F.col("_cum"))) | ((before < hi) & (hi <= F.col("_cum"))))
    agg = picked.groupBy(*g).agg(
        F.max(F.when((before < lo) & (lo <= F.col("_cum")), F.col(value))).alias("_lo"),
        F.max(F.when((before < hi) & (hi <= F.col("_cum")), F.col(value))).alias("_hi"),
    )
    return agg.select(*g, ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))
