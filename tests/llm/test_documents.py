"""Document operators against plain versions on small texts made up for the tests."""

import hashlib
import random
import re

import pytest

from scoutlake.llm import near_duplicates as near_duplicates_module
from scoutlake.llm import repeated_passages
from scoutlake.llm.decontamination import contamination
from scoutlake.llm.near_duplicates import near_duplicates
from scoutlake.llm.repeated_passages import remove_repeats

WORDS = [a + b for a in ("ka", "lo", "mi", "Ru", "tés", "wo") for b in ("", "n", "ra", "st", "vel", "zo")]


def prose(rnd, n):
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def corpus():
    """Texts with exact and near copies, ties, repeated rows, nulls and one long text."""
    rnd = random.Random(4)
    texts = [prose(rnd, rnd.randrange(1, 120)) for _ in range(40)]
    texts += [texts[3], texts[3].upper(), texts[5] + " " + prose(rnd, 3), texts[7].replace("ka", "lo", 1)]
    base = prose(rnd, 100).split()
    for _ in range(30):  # a group of near copies that differ from each other
        copy = list(base)
        for _ in range(rnd.randrange(0, 5)):
            copy[rnd.randrange(100)] = rnd.choice(WORDS)
        texts.append(" ".join(copy))
    texts += ["", "  \n\t", "one", "One", "a" * 400, prose(rnd, 30_000), "x " + texts[9] + " y " + texts[9]]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    return rows + [(900, None), (None, texts[2]), (None, prose(rnd, 50)), rows[4], rows[4]]


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


@pytest.mark.parametrize("size, block_sets", [(4, 1500), (5, 1500), (5, 7)])
def test_near_duplicates(docs, monkeypatch, size, block_sets):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SETS", block_sets)  # 7: the large group is split
    rows = corpus()
    sets = [{tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if (w := words_of(t)) else set() for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = []
    for k, (doc_id, _) in enumerate(rows):
        known = [i for (i, _), g in zip(rows, group) if g == group[k] and i is not None]
        first = min(known) if known else None
        want.append((doc_id, len(sets[k]), first, doc_id == first))
    got = [tuple(r)[:4] for r in near_duplicates(docs(rows), words=size).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("common", [10, 2])
def test_repeated_passages(docs, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "SAMPLED", 1)
    monkeypatch.setattr(repeated_passages, "COMMON", common)  # 2: most repeats are found by single windows
    rows = [r for r in corpus() if r[0] is not None]
    seen, want = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest(),
                     kept.decode("utf-8", "ignore")))
    got = remove_repeats(docs(rows))
    assert {"lang", "score", "class", "part"} <= set(got.columns)
    got = [tuple(r) for r in got.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text").collect()]
    assert sorted(got) == sorted(want)


def test_common_line_is_not_sorted_in_one_place(docs, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SAMPLED", 1, raising=False)
    monkeypatch.setattr(repeated_passages, "COMMON", 2, raising=False)
    sort = repeated_passages._sort

    def small_sort(table):
        assert sum(map(len, table["passages"].to_pylist())) < 5000
        return sort(table)
    monkeypatch.setattr(repeated_passages, "_sort", small_sort)
    rnd = random.Random(6)
    line = prose(rnd, 14)[:60]
    rows = [(i, f"{prose(rnd, 40)} {line} {prose(rnd, 40)}") for i in range(200)]
    got = remove_repeats(docs([*rows, (200, rows[0][1][50:])])).collect()
    assert {r.doc_id: r.n_removed for r in got if r.n_removed} == {200: len(rows[0][1][50:].encode())}


def test_equal_rows_meet_in_a_broadcast_join(docs, spark):
    text = prose(random.Random(7), 60)
    rows = docs([(1, text)] * 6 + [(2, text)]).repartition(6)  # the second document has something to remove
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100m")
    try:
        assert sorted(r.n_removed for r in remove_repeats(rows).collect()) == [0] + [len(text.encode())] * 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_contamination(docs, spark):
    rows = corpus()
    rnd = random.Random(9)
    long_text = rows[20][1]
    items = [(1, prose(rnd, 40)), (2, " ".join(rows[10][1].split()[:20])), (3, long_text), (3, long_text), (4, "One"), (5, ""),
             (6, None), (None, rows[11][1]), (12, rows[12][1].upper()), (13, "kara, lon! mist")]
    rows = [*rows, (950, items[0][1] + " and " + items[0][1]), (951, "ka kara lon mist")]

    def normal(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    want = []
    for doc_id, text in rows:
        words, hit, ids = normal(text), set(), set()
        for item_id, item in items:
            passage = normal(item)
            size = min(13, len(passage))
            windows = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)} if size else set()
            for at in range(len(words) - size + 1) if size else ():
                if tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    ids |= {str(item_id)} - {"None"}
        want.append((doc_id, len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(),
                     bool(hit) and 20 * len(hit) >= len(words)))
    got = contamination(docs(rows), spark.createDataFrame(items, "item_id long, text string"))
    plan = got._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
    assert sorted((tuple(r)[:6] for r in got.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeats])
def test_empty_table(docs, operator):
    assert operator(docs([(1, "a")]).where("doc_id > 1")).collect() == []


def test_contamination_of_nothing(docs, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs([]), none).collect() == []
    row = contamination(docs([(1, "a b")]), none).first()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (2, 0, 0, False)
