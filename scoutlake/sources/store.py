"""Append-only logs and snapshots that change in whole steps.

A store is a folder of Parquet folders, each written once and never changed, and of numbered version files.
A version lists the folders that make up every table.  Readers use the newest version as it was when they
looked, so they see the old or the new files, never a mixture.  Whatever a stopped job wrote
without a version naming it doesn't count.

Along with its logs a store keeps one index of their keys: how often a key was tried, whether it ever
succeeded, and its last lines.  Each append adds a small part for its own keys, in folders by hash of the key;
parts add up, so no append reads or rewrites what was there before.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoutlake import schemas
from scoutlake.operators.attempts import ok, search_error_empty

INDEX = "key_index"
INDEX_BUCKETS = 16
INDEX_KEY = ["log", "rcid", "scope"]
FILE_BYTES = 128 << 20


def _scope(log: str) -> Column:
    """What separates the keys of a log besides the company."""
    return {"search_log": F.lit(""), "score_log": F.col("tag"), "research_log": F.col("preset")}[log]


def key_bucket(rcid: str = "rcid") -> Column:
    return F.pmod(F.xxhash64(rcid), F.lit(INDEX_BUCKETS)).cast("int")


def index_rows(log: str, rows: DataFrame) -> DataFrame:
    """Attempts, success and last lines per key of some lines of a log."""
    success = search_error_empty() if log == "search_log" else ok("error")
    return rows.select(F.lit(log).alias("log"), "rcid", _scope(log).alias("scope"), "seq", success.alias("ok")).groupBy(*INDEX_KEY).agg(
        F.count("*").alias("attempts"), F.bool_or("ok").alias("finished"), F.max("seq").alias("last_seq"),
        F.max(F.when(F.col("ok"), F.col("seq"))).alias("last_ok_seq"))


class Store:
    """The tables below ``root``.  One writer at a time; a second one fails rather than losing a change."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _newest(self) -> tuple[int, dict]:
        folder = self._path(f"{self.root}/versions")
        if not self._files.exists(folder):
            return 0, {"tables": {}, "last_seq": {}, "steps": {}}
        names = [f.getPath().getName() for f in self._files.listStatus(folder)]
        number = max((int(n[:-5]) for n in names if n.endswith(".json")), default=0)
        text = self.spark.read.text(f"{self.root}/versions/{number:012d}.json", wholetext=True).first()[0]
        return number, json.loads(text)

    def _commit(self, number: int, version: dict) -> None:
        """Makes a version the newest one by renaming its file, which fails if there is one of that number."""
        aside = self._path(f"{self.root}/versions/{uuid.uuid4().hex}")
        out = self._files.create(aside)
        out.write(bytearray(json.dumps(version).encode()))
        out.close()
        if not self._files.rename(aside, self._path(f"{self.root}/versions/{number + 1:012d}.json")):
            raise RuntimeError(f"another job changed {self.root} at the same time")

    def _write(self, table: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        path = f"{table}/part={uuid.uuid4().hex[:16]}"
        rows.write.partitionBy(*partition_by).parquet(f"{self.root}/{path}")
        return path

    def _read(self, path: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.root}/{path}")

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """All rows of a table in the newest version."""
        paths = self._newest()[1]["tables"].get(table, [])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{p}" for p in paths])

    def step(self, name: str) -> DataFrame | None:
        """The rows that a finished step wrote; None if it isn't finished."""
        path = self._newest()[1]["steps"].get(name)
        return None if path is None else self._read(path)

    def steps(self) -> list[str]:
        return list(self._newest()[1]["steps"])

    def last_seq(self, log: str) -> int:
        """The last line number of a log; -1 if it has none."""
        return self._newest()[1]["last_seq"].get(log, -1)

    def extend(self, table: str, rows: DataFrame) -> None:
        """Adds rows to a table, with the number of its parts so far as ``part``."""
        number, version = self._newest()
        parts = version["tables"].setdefault(table, [])
        parts.append(self._write(table, rows.withColumn("part", F.lit(len(parts)))))
        self._commit(number, version)

    def index_lines(self, log: str, lines: DataFrame) -> None:
        """Enters the keys of a log that is kept elsewhere into the index, once; later appends go on after its last line."""
        step = f"index {log}"
        if self.step(step) is not None:
            return
        number, version = self._newest()
        keys = self._write_index(log, lines)
        version["tables"].setdefault(INDEX, []).append(keys)
        version["last_seq"][log] = self._read(keys).agg(F.max("last_seq")).first()[0] or 0
        version["steps"][step] = keys
        self._commit(number, version)

    def _write_index(self, log: str, lines: DataFrame) -> str:
        return self._write(INDEX, index_rows(log, lines).withColumn("bucket", key_bucket()).repartition("bucket"), ("bucket",))

    def append(self, log: str, rows: DataFrame, step: str | None = None) -> DataFrame:
        """Adds lines to a log and its keys to the index, both in one version, and returns the added lines.

        Lines arrive in order of ``seq``: those up to the log's last line are already there and are left out,
        so an append that arrives twice counts once."""
        number, version = self._newest()
        schema = schemas.TABLES[log]
        fresh = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if log in version["last_seq"]:
            fresh = fresh.filter(F.col("seq") > version["last_seq"][log])
        path = self._write(log, fresh)
        written = self._read(path, schema)
        keys = self._write_index(log, written)
        last = written.agg(F.max("seq")).first()[0]
        if last is not None:
            version["tables"].setdefault(log, []).append(path)
            version["tables"].setdefault(INDEX, []).append(keys)
            version["last_seq"][log] = last
        if step:
            version["steps"][step] = path
        self._commit(number, version)
        return written

    def replace(self, table: str, rows: DataFrame, step: str | None = None) -> DataFrame:
        """Puts a new snapshot in the place of a table's old rows."""
        number, version = self._newest()
        path = self._write(table, rows)
        version["tables"][table] = [path]
        if step:
            version["steps"][step] = path
        self._commit(number, version)
        return self._read(path)

    def key_index(self, log: str | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The index of finished keys: ``log``, ``rcid``, ``scope``, ``attempts``, ``finished``, ``last_seq`` and ``last_ok_seq``.

        With ``keys`` (a small table with ``rcid``) only these, read from the folders that can hold them."""
        schema = "log string, rcid long, scope string, attempts long, finished boolean, last_seq long, last_ok_seq long, bucket int"
        paths = self._newest()[1]["tables"].get(INDEX, [])
        parts = self.spark.createDataFrame([], schema)
        if paths:
            parts = self.spark.read.schema(schema).option("basePath", f"{self.root}/{INDEX}").parquet(*[f"{self.root}/{p}" for p in paths])
        if log:
            parts = parts.filter(F.col("log") == log)
        if keys is not None:
            buckets = [r[0] for r in keys.select(key_bucket()).distinct().collect()]  # INDEX_BUCKETS numbers at most
            parts = parts.filter(F.col("bucket").isin(buckets)).join(keys.select("rcid").distinct(), "rcid", "left_semi")
        return parts.groupBy(*INDEX_KEY).agg(
            F.sum("attempts").alias("attempts"), F.bool_or("finished").alias("finished"), F.max("last_seq").alias("last_seq"),
            F.max("last_ok_seq").alias("last_ok_seq"))

    def merge_files(self, most_folders: int = 1) -> None:
        """Rewrites every table that has more than ``most_folders`` folders as one with few files.

        The old folders stay for readers that still use them; delete those that the newest version doesn't
        list once no such reader is left."""
        number, version = self._newest()
        for table, paths in list(version["tables"].items()):
            if len(paths) <= most_folders:
                continue
            size = sum(self._files.getContentSummary(self._path(f"{self.root}/{p}")).getLength() for p in paths)
            if table == INDEX:
                rows = self.key_index().withColumn("bucket", key_bucket()).repartition("bucket")
                version["tables"][table] = [self._write(table, rows, ("bucket",))]
            else:
                rows = self.read(table, schemas.TABLES[table]).repartition(-(-size // FILE_BYTES) or 1)
                version["tables"][table] = [self._write(table, rows)]
        self._commit(number, version)
