"""Removes passages that already occurred earlier in the corpus.

A window of 100 bytes is a repeat if the same bytes start earlier.  Sorting all suffixes
of a corpus would move many times its size, so the suffix sort gets only what it must
decide:

1. Every window has an anchor, the 40-byte string in it with the least hash.  Windows in
   a row with the same anchor form a segment.  Equal windows have equal anchors, so
   segments are dealt by anchor, as hashes only.
2. Segments whose anchor occurs once have no repeats.  Of segments with equal bytes all but
   the earliest are repeats, which settles the inside of copied passages.
3. Only different segments with a common anchor, at the edges of copied passages, need their
   text.  It is fetched, suffix-sorted, and neighbours with 100 common bytes are repeats.

A line that many documents hold in different surroundings would bring as many different
segments into one sort.  Anchors that are common in a sample of the texts therefore have
each of their windows dealt on its own, by its hash: only equal windows meet, and of those
that one task finds all but the earliest are settled before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlake.operators.components import checkpointed
from scoutlake.llm.suffix_sort import eight_bytes, same_prefix, suffix_order
from scoutlake.llm.words import U, mix, text_bytes

WINDOW, ANCHOR = 100, 40
CHOICES = WINDOW - ANCHOR + 1
PIECE = 1 << 16
POSITION_BITS = U(20)
BUCKET_BYTES, SORTED_BYTES = 32_000_000, 3_000_000
#: One text in so many is looked at for common anchors; so many different segments there make one.
SAMPLED, COMMON = 1000, 10
FACTOR, OTHER_FACTOR = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | U(1)


def _powers(factor: int) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(PIECE + WINDOW, factor, np.uint64))))


POWERS, INVERSES = _powers(FACTOR), _powers(pow(FACTOR, -1, 1 << 64))
OTHER_POWERS, OTHER_INVERSES = _powers(OTHER_FACTOR), _powers(pow(OTHER_FACTOR, -1, 1 << 64))
#: Anchor of segments that are known to be repeats.
REPEAT = U((1 << 64) - 1)
#: Segments as columns of bytes: anchor, content, owner's place in the two id columns, start, windows.
SEGMENTS = "bucket int, doc binary, text_key binary, owner binary, anchor binary, content binary, start binary, windows binary"
#: One run of windows: repeats if ``anchor`` is null, else to be decided with all of that anchor.
FOUND = "doc long, text_key long, run long, anchor long"
#: How a run's number is made up.
RUN = np.dtype([("start", "<u4"), ("windows", "<u4")])
NAMES = ["doc", "text_key", "owner", "anchor", "content", "start", "windows"]
TYPES = [np.int64, np.int64, np.uint32, np.uint64, np.uint64, np.uint32, np.uint8]


def segments(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, start and number of windows of each segment of a text."""
    found = []
    for at in range(0, len(text) - WINDOW + 1, PIECE):
        part = text[at:at + PIECE + WINDOW - 1]
        n = len(part)
        sums = np.concatenate(([U(0)], np.cumsum(BYTE_VALUES[part] * POWERS[:n])))
        hashed = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * INVERSES[:n - ANCHOR + 1])
        hashed = (hashed >> POSITION_BITS << POSITION_BITS) | np.arange(len(hashed), dtype=np.uint64)
        least, width = hashed, 1
        while width * 2 <= CHOICES:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        count = n - WINDOW + 1
        least = np.minimum(least[:count], least[CHOICES - width:CHOICES - width + count])
        begin = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        end = np.append(begin[1:], count)
        content = mix((sums[end + WINDOW - 1] - sums[begin]) * INVERSES[begin] + (end - begin).astype(np.uint64))
        found.append((least[begin] >> POSITION_BITS, content, begin + at, end - begin))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64),) * 4


def single_windows(text: np.ndarray, start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """The windows of some segments of a text as segments of their own, with their hash as anchor
    and 32 bits of another hash as content."""
    anchor, content, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, n in zip(start.tolist(), windows.tolist()):
        for b in range(a, a + n, PIECE):
            count = min(PIECE, a + n - b)
            part = text[b:b + count + WINDOW - 1]
            for hashed, powers, inverses in ((anchor, POWERS, INVERSES), (content, OTHER_POWERS, OTHER_INVERSES)):
                sums = np.concatenate(([U(0)], np.cumsum(BYTE_VALUES[part] * powers[:len(part)])))
                hashed.append(mix((sums[WINDOW:] - sums[:-WINDOW]) * inverses[:count]))
            at.append(np.arange(b, b + count))
    at = np.concatenate(at)
    return np.minimum(np.concatenate(anchor), REPEAT - U(1)), np.concatenate(content) >> U(32), at, np.ones(len(at), np.int64)


def _planes(values: np.ndarray) -> bytes:
    """Numbers as bytes: first the lowest byte of all, then the next.  Leading zeros so
    lie together and take next to no room in the compressed shuffle."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _packed(bucket: np.ndarray, buckets: int, columns: list[np.ndarray], owners: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Rows dealt to buckets, each bucket's as one row of byte columns."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for b in np.flatnonzero(np.diff(cuts)):
        at = order[cuts[b]:cuts[b + 1]]
        used, owner = np.unique(columns[0][at], return_inverse=True)
        rows.append([int(b), *(_planes(o[used]) for o in owners), _planes(owner.astype(np.uint32)),
                     *(_planes(c[at].astype(t)) for c, t in zip(columns[1:], TYPES[3:]))])
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary() if i else pa.int32()) for i in range(8)],
                                      ["bucket", *NAMES])


def _unpacked(table: pa.Table) -> list[np.ndarray]:
    """Document, text key and the columns after ``owner`` of all rows of a bucket."""
    out = []
    for row in table.to_pylist():
        doc, key, owner, *rest = (_from_planes(row[n], t) for n, t in zip(NAMES, TYPES))
        out.append((doc[owner], key[owner], *rest))
    return [np.concatenate(c) for c in zip(*out)]


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in text_bytes(batch.column("text")):
            anchor, content, _, _ = segments(np.frombuffer(text, np.uint8))
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (anchor, content)], ["anchor", "content"])


def common_anchors(keyed: DataFrame) -> np.ndarray:
    """Sorted anchors that many different segments share."""
    sample = keyed.where(F.pmod("text_key", F.lit(SAMPLED)) == 0).select("text").mapInArrow(_sample, "anchor long, content long")
    found = sample.distinct().groupBy("anchor").count().where(F.col("count") >= COMMON).select("anchor").collect()
    return np.sort(np.array([r.anchor for r in found], np.int64).view(np.uint64))


def _settled_here(columns: list[np.ndarray], doc: np.ndarray, key: np.ndarray) -> None:
    """Marks segments that repeat an earlier one of the same task."""
    owner, anchor, content, start, _ = columns
    order = np.lexsort((content, anchor))
    same = np.concatenate(([False], ~_changes(anchor[order], content[order])[1:]))
    same[:-1] |= same[1:].copy()
    at = order[same]  # all that have an equal
    at = at[np.lexsort((start[at], key[owner[at]], doc[owner[at]], content[at], anchor[at]))]
    if len(at):
        first = np.flatnonzero(_changes(anchor[at], content[at]))
        first = at[np.repeat(first, np.diff(np.append(first, len(at))))]
        # Identical rows of the table hold the earliest segment more than once.
        later = (start[at] != start[first]) | (doc[owner[at]] != doc[owner[first]]) | (key[owner[at]] != key[owner[first]])
        anchor[at[later]] = REPEAT


def _deal(buckets: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, key = (batch.column(c).to_numpy() for c in ("doc", "text_key"))
            parts, held = [], 0
            texts = text_bytes(batch.column("text"))
            for i, text in enumerate(texts):
                text = np.frombuffer(text, np.uint8)
                found = segments(text)
                if len(common):
                    shared = common[np.minimum(np.searchsorted(common, found[0]), len(common) - 1)] == found[0]
                    if shared.any():
                        single = single_windows(text, found[2][shared], found[3][shared])
                        found = tuple(np.concatenate((c[~shared], w)) for c, w in zip(found, single))
                parts.append((np.full(len(found[0]), i), *found))
                held += len(text)
                if held >= 2 * BUCKET_BYTES or i == len(texts) - 1:
                    columns = [np.concatenate(c) for c in zip(*parts)]
                    _settled_here(columns, doc, key)
                    bucket = np.where(columns[1] == REPEAT, mix(key.view(np.uint64))[columns[0]], columns[1]) % U(buckets)
                    yield _packed(bucket.astype(np.int64), buckets, columns, (doc, key))
                    parts, held = [], 0
    return run


def _found(doc: np.ndarray, key: np.ndarray, start: np.ndarray, windows: np.ndarray, anchor: np.ndarray | None = None) -> pa.Table:
    """One row per run."""
    runs = _runs(start, windows).view(np.int64)
    anchors = pa.nulls(len(doc), pa.int64()) if anchor is None else pa.array(anchor.view(np.int64))
    return pa.table({"doc": pa.array(doc, pa.int64()), "text_key": pa.array(key, pa.int64()), "run": pa.array(runs), "anchor": anchors})


def _runs(start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), RUN)
    out["start"], out["windows"] = start, windows
    return out


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before in any column."""
    return np.concatenate(([True], np.any([c[1:] != c[:-1] for c in columns], axis=0)))


def _settle(table: pa.Table) -> pa.Table:
    doc, key, anchor, content, start, windows = _unpacked(table)
    order = np.lexsort((start, key, doc, content, anchor))
    doc, key, anchor, content, start, windows = (c[order] for c in (doc, key, anchor, content, start, windows))
    once = _changes(anchor, content, doc, key, start)  # identical rows of the table count once here
    doc, key, anchor, content, start, windows = (c[once] for c in (doc, key, anchor, content, start, windows))
    new_anchor = _changes(anchor)
    new_content = new_anchor | _changes(content)
    group = np.cumsum(new_anchor) - 1
    known = anchor == REPEAT
    ask = new_content & ~known & (np.bincount(group, new_content)[group] > 1)
    gone = ~new_content | known
    return pa.concat_tables([_found(doc[gone], key[gone], start[gone], windows[gone]),
                             _found(doc[ask], key[ask], start[ask], windows[ask], anchor[ask])])


def _fetch(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, ends = batch.column("asked").flatten(), np.cumsum(batch.column("asked").value_lengths().to_numpy())
            runs, anchors = (asked.field(c).to_numpy() for c in ("run", "anchor"))
            texts = text_bytes(batch.column("text"))
            for i, text in enumerate(texts):
                here = slice(ends[i - 1] if i else 0, ends[i])
                part = (mix(anchors[here].view(np.uint64)) % U(parts)).astype(np.int64)
                for p in np.unique(part):
                    mine = runs[here][part == p].view(RUN)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([int(p)], pa.int32()), batch.column("doc").slice(i, 1), batch.column("text_key").slice(i, 1),
                        pa.array([mine.tobytes()], pa.binary()),
                        pa.array([b"".join(text[a:a + n + WINDOW - 1] for a, n in zip(mine["start"].tolist(), mine["windows"].tolist()))],
                                 pa.binary())], ["part", "doc", "text_key", "runs", "passages"])
    return run


def repeated_windows(text: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which of the ``windows`` (positions in ``text``, earliest first) repeat an earlier one."""
    keys = eight_bytes(text)
    rank = np.full(len(text), -1, np.int64)
    rank[windows] = np.arange(len(windows))
    order = suffix_order(text, keys, WINDOW)
    order = order[rank[order] >= 0]
    if not len(order):
        return np.zeros(0, bool)
    alike = np.concatenate(([False], same_prefix(order[:-1], order[1:], keys, WINDOW)))
    group = np.cumsum(~alike) - 1
    earliest = np.minimum.reduceat(rank[order], np.flatnonzero(~alike))
    repeat = np.zeros(len(windows), bool)
    repeat[rank[order]] = rank[order] != earliest[group]
    return repeat


def _sort(table: pa.Table) -> pa.Table:
    table = table.sort_by([("doc", "ascending"), ("text_key", "ascending")])
    runs = [np.frombuffer(r, RUN) for r in table["runs"].to_pylist()]
    sizes = [len(r) for r in runs]
    doc, key = (np.repeat(table[c].to_numpy(), sizes) for c in ("doc", "text_key"))
    runs, text = np.concatenate(runs), np.frombuffer(b"".join(table["passages"].to_pylist()), np.uint8)
    begin = np.cumsum(runs["windows"].astype(np.int64) + WINDOW - 1) - runs["windows"] - WINDOW + 1
    order = np.lexsort((runs["start"], key, doc))
    doc, key, runs, begin = doc[order], key[order], runs[order], begin[order]
    count = runs["windows"].astype(np.int64)
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    segment = np.repeat(np.arange(len(runs)), count)
    repeat = repeated_windows(text, begin[segment] + inside)
    start, segment = runs["start"][segment].astype(np.int64)[repeat] + inside[repeat], segment[repeat]
    first = np.flatnonzero(_changes(segment, start - np.arange(len(start)))) if len(start) else start
    return _found(doc[segment[first]], key[segment[first]], start[first], np.diff(np.append(first, len(start))))


def removed_spans(runs: np.ndarray) -> np.ndarray:
    """Maximal runs of bytes covered by the windows of ``runs``: rows of begin and end."""
    runs = np.sort(runs, order="start")
    begin, end = runs["start"].astype(np.int64), runs["start"].astype(np.int64) + runs["windows"] + WINDOW - 1
    reach = np.maximum.accumulate(end) if len(end) else end
    opens = np.flatnonzero(np.concatenate(([True], begin[1:] > reach[:-1]))) if len(end) else np.zeros(0, np.int64)
    return np.stack((begin[opens], np.append(reach[opens[1:] - 1], reach[-1:])), axis=1)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, copies = [], batch.column("copy").to_pylist()
        for i, text in enumerate(text_bytes(batch.column("text"))):
            spans = removed_spans(np.array(batch.column("removed")[i].as_py() or [], np.int64).view(RUN))
            if copies[i] > 1 and len(text) >= WINDOW:  # an equal row is earlier
                spans = np.array([[0, len(text)]])
            edges = [0, *spans.ravel().tolist(), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))]
        old = [n for n in batch.schema.names if n not in ("copy", "removed", "text")]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in old), *columns],
                                         [*old, "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Takes every byte out of the texts that is covered by a 100-byte string which also
    starts earlier: in a document with a smaller doc_id, or further up in the same one.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Its other columns stay, but for those named
    like the new ones.  Returns one row per row with the kept ``text`` (characters cut by a
    removal go too) and new columns ``n_bytes`` (of the text before), ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` (of the kept bytes).

    Null texts are empty.  Rows without doc_id come last.  Different texts under one doc_id
    are ordered by a hash of the text; of wholly equal rows one is the earliest.
    """
    names = ("doc", "text_key", "copy", "removed", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    docs = docs.drop(*names).withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    keyed = docs.withColumn("doc", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))).withColumn(
        "text_key", F.xxhash64("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = keyed.select("doc", "text_key", "text").mapInArrow(
        _deal(max(4, -(-size // BUCKET_BYTES)), common_anchors(keyed)), SEGMENTS)
    settled = checkpointed(dealt.groupBy("bucket").applyInArrow(_settle, FOUND))
    asked = settled.where("anchor is not null").groupBy("doc", "text_key").agg(F.collect_list(F.struct("run", "anchor")).alias("asked"))
    parts = max(1, int(settled.where("anchor is not null").count() * (WINDOW + CHOICES // 2) / SORTED_BYTES))
    placed = keyed.repartition("doc", "text_key")
    passages = placed.select("doc", "text_key", "text").dropDuplicates(["doc", "text_key"]).join(asked, ["doc", "text_key"]).mapInArrow(
        _fetch(parts), "part int, doc long, text_key long, runs binary, passages binary")
    sorted_out = checkpointed(passages.groupBy("part").applyInArrow(_sort, FOUND))
    removed = settled.where("anchor is null").union(sorted_out).groupBy("doc", "text_key").agg(F.collect_list("run").alias("removed"))
    # Numbered by a window, equal rows meet however Spark joins.
    joined = keyed.join(removed, ["doc", "text_key"], "left").withColumn(
        "copy", F.row_number().over(Window.partitionBy("doc", "text_key").orderBy("doc")))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text"]
    return joined.select("copy", "removed", *docs.columns).mapInArrow(_cut, ", ".join(
        [*fields, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"]))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 repeated bytes are gone."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
