"""Turning scores into a repeatable research work queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutlake.functions.text import digits_key, is_blank, strip_ws
from scoutlake.functions.urls import is_valid_http_url
from scoutlake.operators.attempts import last_per_key
from scoutlake.operators.ordered import positions


def company_keys(companies: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Company lines with an integer key (trimmed, all ASCII digits) as rcid,
    the last line per key winning.  Only ``columns`` are carried (all by
    default), so long text columns that are not needed are never read."""
    cols = [c for c in (columns if columns is not None else companies.columns) if c not in ("seq", "rcid")]
    keyed = companies.select("seq", digits_key("rcid").alias("rcid"), *cols).filter(F.col("rcid").isNotNull())
    return last_per_key(keyed, ["rcid"])


def qualifying_scores(scores: DataFrame, min_priority: int = 4, tag: str | None = None) -> DataFrame:
    """Score rows at or above the threshold, then the last such row per key.
    Filtering first means a later low score does not remove an earlier high one."""
    s = scores.filter(F.col("research_priority_score") >= min_priority)
    if tag is not None:
        s = s.filter(F.col("tag") == tag)
    return last_per_key(s.select("rcid", "seq", "research_priority_score", "online_presence_score"), ["rcid"])


def select_candidates(scores: DataFrame, companies: DataFrame, min_priority: int = 4,
                      tag: str | None = None) -> DataFrame:
    """Companies whose last qualifying score reaches the threshold, with their
    metadata.  Both sides are reduced to one row per key before the join."""
    q = qualifying_scores(scores, min_priority, tag).drop("seq")
    c = company_keys(companies, ["name", "homepage_url", "short_description", "category_list"]).drop("seq")
    return q.join(c, "rcid", "inner").select(
        "rcid", "name", "homepage_url", "short_description", "research_priority_score",
        F.coalesce("online_presence_score", F.lit(0)).alias("online_presence_score"), "category_list",
    )


def orphan_scores(scores: DataFrame, companies: DataFrame, min_priority: int = 4) -> DataFrame:
    """Qualifying scored keys without company metadata, with their last score."""
    q = qualifying_scores(scores, min_priority).select("rcid", F.col("research_priority_score").alias("last_score"))
    c = companies.select(digits_key("rcid").alias("rcid")).filter(F.col("rcid").isNotNull())
    return q.join(c, "rcid", "left_anti")


def candidate_counts(scores: DataFrame, min_priority: int = 4) -> DataFrame:
    """Distinct qualifying companies per priority, before the metadata join."""
    return qualifying_scores(scores, min_priority).groupBy("research_priority_score").agg(
        F.count(F.lit(1)).alias("companies")
    )


def sample_hash(seed, key) -> F.Column:
    """Lower-case hex MD5 of '<seed>:<key>' - a repeatable, partition-free order."""
    return F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col(key).cast("string")))


def ranked_limit(df: DataFrame, partition_by: Sequence[str], order_by: Sequence, n: int | None,
                 name: str, bucket=None) -> DataFrame:
    """Rows ranked 1..n per partition in order (all rows when n is None).

    Positions are counted in buckets, so a huge stratum never lands in a single
    task."""
    ranked = positions(df, order_by, partition_by, bucket=bucket, name=name)
    return ranked if n is None else ranked.filter(F.col(name) <= n)


def stratified_sample(candidates: DataFrame, n: int = 50, priorities: Sequence[int] = (5, 4),
                      seed: int = 2026, strata: str = "research_priority_score") -> DataFrame:
    """Exactly min(n, size) candidates per requested priority, repeatable and
    independent of partitioning: rank by MD5 of seed and key, ties by key.
    ``n = 0`` means all."""
    c = candidates.filter(F.col(strata).isin(list(priorities))).withColumn("_h", sample_hash(seed, "rcid"))
    limit = None if n == 0 else n
    out = ranked_limit(c, [strata], ["_h", "rcid"], limit, "sample_rank", bucket=F.substring("_h", 1, 3))
    return out.withColumn("sample_rank", F.col("sample_rank").cast("int")).drop("_h")


def order_queue(candidates: DataFrame, preview: int = 10, width: int = 1 << 16) -> DataFrame:
    """Queue order: priority descending, then key ascending.

    ``rank_in_priority`` is computed per priority over key buckets; the global
    ``queue_rank`` adds the number of candidates at higher priorities, taken
    from a per-priority count."""
    p = candidates.withColumnRenamed("research_priority_score", "priority")
    ranked = positions(p, ["rcid"], ["priority"], bucket=F.floor(F.col("rcid") / width), name="rank_in_priority")
    counts = p.groupBy("priority").agg(F.count(F.lit(1)).alias("_n"))
    higher = counts.select(
        "priority",
        F.coalesce(
            F.sum("_n").over(Window.orderBy(F.col("priority").desc()).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_above"),
    )
    return ranked.join(higher, on="priority", how="inner").select(
        "*",
        (F.col("_above") + F.col("rank_in_priority")).alias("queue_rank"),
        (F.col("rank_in_priority") <= preview).alias("in_preview"),
    ).drop("_above")


def target_ids(candidates: DataFrame, ids: DataFrame) -> DataFrame:
    """Restrict a run to listed keys: one row per listed key, whether it is a
    candidate and its priority."""
    listed = ids.select("rcid").distinct()
    c = candidates.select("rcid", F.col("research_priority_score").alias("priority"), F.lit(True).alias("_m"))
    return listed.join(c, "rcid", "left").select(
        "rcid", F.coalesce("_m", F.lit(False)).alias("matched"), "priority"
    )


def validate_companies(companies: DataFrame) -> DataFrame:
    """Add ``valid``, ``reasons`` and ``name_clean`` to company lines.

    Reasons in order: 'bad rcid' (trimmed key not all digits), 'bad cb_url'
    (missing, blank or not an http(s) URL with a host), 'bad homepage_url' (not
    blank and invalid; a scheme-less homepage is invalid here)."""
    reasons = F.array_compact(
        F.array(
            F.when(~F.coalesce(strip_ws("rcid").rlike("^[0-9]+$"), F.lit(False)), F.lit("bad rcid")),
            F.when(is_blank("cb_url") | ~is_valid_http_url("cb_url"), F.lit("bad cb_url")),
            F.when(~is_blank("homepage_url") & ~is_valid_http_url("homepage_url"), F.lit("bad homepage_url")),
        )
    )
    return companies.select(
        "*",
        F.when(is_blank("name"), F.lit("Unknown")).otherwise(F.col("name")).alias("name_clean"),
        (F.size(reasons) == 0).alias("valid"),
        F.when(F.size(reasons) > 0, F.array_join(reasons, "; ")).alias("reasons"),
    )


def valid_companies(companies: DataFrame) -> DataFrame:
    return validate_companies(companies).filter("valid")


def valid_company_keys(companies: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Valid lines, last line per trimmed key (kept as text), carrying
    ``name_clean`` and the given columns (all by default)."""
    keep = list(columns) if columns is not None else companies.columns
    need = list(dict.fromkeys(["seq", "rcid", "name", "cb_url", "homepage_url", *keep]))
    v = valid_companies(companies.select(*need)).withColumn("rcid", strip_ws("rcid"))
    out = [c for c in dict.fromkeys(["seq", "rcid", "name_clean", *keep])]
    return last_per_key(v.select(*out), ["rcid"])


def find_companies(companies: DataFrame, pattern: str | None = "labs", rcid: str | None = None) -> DataFrame:
    """Valid companies by key (the first matching line) or by a case-insensitive,
    Unicode-aware regular expression searched in the name."""
    v = valid_companies(companies)
    if rcid is not None:
        hit = v.filter(strip_ws("rcid") == str(rcid).strip())
        return hit.groupBy().agg(F.min_by(F.struct("seq", "rcid", "name"), F.col("seq")).alias("r")).filter(
            F.col("r").isNotNull()
        ).select("r.*")
    return v.filter(F.col("name").rlike(f"(?iu){pattern}")).select("seq", "rcid", "name")


def slice_rows(companies: DataFrame, offset: int = 0, limit: int | None = None, width: int = 1 << 20) -> DataFrame:
    """Lines at positions offset+1 .. offset+limit by seq, then only the valid
    ones, so fewer rows than asked may come back.  ``limit=None`` means all and
    0 means none."""
    if limit == 0:
        return validate_companies(companies.limit(0)).select("seq", F.lit(0).cast("long").alias("position"), "rcid")
    ranked = positions(companies, ["seq"], width=width)
    keep = F.col("position") > offset
    if limit is not None:
        keep = keep & (F.col("position") <= offset + limit)
    return validate_companies(ranked.filter(keep)).filter("valid").select("seq", "position", "rcid")


def random_sample(companies: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """n lines drawn by seeded MD5 order of seq (a distributed top-n), then
    only the valid ones."""
    h = companies.withColumn("_h", sample_hash(seed, "seq"))
    top = h.orderBy("_h", "seq").limit(n)
    drawn = top.withColumn("draw_rank", F.row_number().over(Window.orderBy("_h", "seq")).cast("int"))
    return validate_companies(drawn).filter("valid").select("seq", "draw_rank", "rcid", "name")
