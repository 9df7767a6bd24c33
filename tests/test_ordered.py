"""Bucketed running totals equal a direct window at any bucket width and
partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scoutlake.operators.ordered import positions, rate_audit, running
from scoutlake.operators.selection import stratified_sample


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = [(i, rnd.choice(["a", "b", None]), rnd.choice([None, 1, 2, 3]) ) for i in rnd.sample(range(10_000), 500)]
    return spark.createDataFrame(data, "seq long, part string, v int")


@pytest.mark.parametrize("width,parts", [(1 << 20, 1), (97, 3), (5, 8)])
def test_running_equals_window(rows, width, parts):
    df = rows.repartition(parts)
    got = running(df, ["part"], ["seq"], {"s": ("sum", F.coalesce("v", F.lit(0))), "m": ("max", F.col("v"))}, width=width)
    w = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.sum(F.coalesce("v", F.lit(0))).over(w).alias("s"), F.max("v").over(w).alias("m"))
    assert sorted(map(tuple, got.select("seq", "s", "m").collect())) == sorted(map(tuple, want.collect()))


def test_positions_exclusive_and_global(rows):
    got = positions(rows, ["seq"], width=13)
    want = rows.select("seq", F.row_number().over(Window.orderBy("seq")).alias("position"))
    assert sorted(map(tuple, got.select("seq", "position").collect())) == sorted(map(tuple, want.collect()))


def test_rate_window_edges(spark):
    df = spark.createDataFrame([(1, "s", 0), (2, "s", 59), (3, "s", 60)], "call_id long, service string, sec long")
    df = df.withColumn("started_at", F.timestamp_seconds("sec"))
    got = {r.call_id: (r.in_window, r.gap_s) for r in rate_audit(df, limit=1, bucket_s=60).collect()}
    assert got == {1: (1, None), 2: (2, 59.0), 3: (2, 1.0)}


def test_stratified_sample_ignores_partitioning(spark):
    data = [(i, 4 + i % 2) for i in range(300)]
    df = spark.createDataFrame(data, "rcid long, research_priority_score int")
    a = stratified_sample(df.repartition(1), n=20)
    b = stratified_sample(df.repartition(7), n=20)
    c = stratified_sample(df.repartition(5), n=0)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() == 40 and c.count() == 300
    top = {(r.rcid, r.sample_rank) for r in c.filter("sample_rank <= 20").collect()}
    assert top == {(r.rcid, r.sample_rank) for r in a.collect()}
