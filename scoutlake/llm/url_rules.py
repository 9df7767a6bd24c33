"""Allow and block rules for web addresses, applied with a sort-merge range join.

The labels of a host in reverse order, each ended by a dot, make a key that begins
with the keys of all its parent domains.  So a rule covers one interval of the
sorted keys, and intervals of different rules are nested or apart.  Addresses and
rules are dealt to ranges of the key space, a rule to every range it reaches into, and
sorted.  One sweep over each range keeps the rules around the current key on a stack.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEYS_PER_RANGE = 100
SCHEMA = "page_id long, range int, key string, is_url int, host string, path string, verdict string"


def host_key(host: str) -> str:
    return "".join(f"{label}." for label in reversed(host.split("."))) if host else ""


def _place_urls(starts: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hosts, paths = batch.columns
            # The hash after the key spreads the addresses of one busy host over many ranges.
            keys = [f"{host_key(h)} {xxhash.xxh3_64_hexdigest(f'{i} {p}')}"
                    for i, h, p in zip(ids.to_pylist(), hosts.to_pylist(), paths.to_pylist())]
            n = len(keys)
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([bisect_right(starts, k) for k in keys], pa.int32()), pa.array(keys, pa.string()),
                pa.array([1] * n, pa.int32()), hosts, paths, pa.nulls(n, pa.string())],
                ["page_id", "range", "key", "is_url", "host", "path", "verdict"])
    return run


def _place_rules(starts: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for rule in batch.to_pylist():
                key = host_key(rule["host"])
                last = bisect_right(starts, key[:-1] + "/") if key else len(starts)  # "/" follows "."
                rows += [rule | {"page_id": None, "range": r, "key": key, "is_url": 0}
                         for r in range(bisect_right(starts, key), last + 1)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("range", pa.int32()), ("key", pa.string()), ("is_url", pa.int32()),
                ("host", pa.string()), ("path", pa.string()), ("verdict", pa.string())]))
    return run


class Domain:
    """The rules of one host on the stack: verdicts by path."""

    def __init__(self, key: str, host: str):
        self.key, self.host, self.verdicts, self.sizes = key, host, {}, []

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = max(verdict, self.verdicts.get(path, verdict))  # block wins over allow
        self.sizes = sorted({len(p) for p in self.verdicts}, reverse=True)

    def longest(self, path: str) -> str | None:
        return next((path[:n] for n in self.sizes if n <= len(path) and path[:n] in self.verdicts), None)


def _sweep(default: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, stack = None, []
        for batch in batches:
            out = []
            for page_id, at, key, is_url, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                if at != here:
                    here, stack = at, []
                while stack and not key.startswith(stack[-1].key):
                    stack.pop()
                if not is_url:
                    if not stack or stack[-1].key != key:
                        stack.append(Domain(key, host))
                    stack[-1].add(path, verdict)
                    continue
                fits = [(len(d.host) + len(p), len(d.host), d, p) for d in stack if (p := d.longest(path)) is not None]
                if fits:
                    _, _, domain, p = max(fits, key=lambda x: x[:2])
                    out.append((page_id, host, path, f"{domain.host}{p}", domain.verdicts[p]))
                else:
                    out.append((page_id, host, path, None, default))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.string()] * 4))],
                ["page_id", "host", "path", "rule", "verdict"])
    return run


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict of the longest fitting rule for each address.

    ``pages`` needs ``page_id`` (long) and ``url``, ``rules`` has ``host``, ``path`` and
    ``verdict`` (``allow`` or ``block``).  A rule fits its host and all subdomains where the
    address's path starts with the rule's; an empty host fits all.  The longest rule
    text wins, then the longer host; of two equal rules the blocking one.

    Returns one row per page: ``page_id``, ``host`` (between the first ``://`` and the next
    ``/``, ``?`` or ``#``, A-Z lower-cased), ``path`` (from there to ``?`` or ``#``), ``rule`` (host
    and path, null if none fits) and ``verdict`` (``default`` if none fits).  Null
    addresses and those without ``://`` have an empty host and path.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"),
                         F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER).alias("host"),
                         F.regexp_extract(url, PARTS, 2).alias("path"))
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, KEYS_PER_RANGE * ranges / max(1, parts.count()))
    # The sample only sets where ranges begin; every address is judged.
    sample = parts.sample(share, seed=1).mapInArrow(_place_urls([]), SCHEMA).select("key")
    keys = sorted(r["key"] for r in sample.collect())
    starts = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []
    rules = rules.select(F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    events = parts.mapInArrow(_place_urls(starts), SCHEMA).union(rules.mapInArrow(_place_rules(starts), SCHEMA))
    dealt = events.repartition(ranges, "range").sortWithinPartitions("range", "key", "is_url")
    return dealt.mapInArrow(_sweep(default), "page_id long, host string, path string, rule string, verdict string")


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of the pages table judged by the site's five language rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
