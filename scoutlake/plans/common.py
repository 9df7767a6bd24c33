"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoutlake.sources.tables import read_table


def load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame] | DataFrame:
    frames = [read_table(spark, tables_dir, n) for n in names]
    return frames[0] if len(frames) == 1 else frames
