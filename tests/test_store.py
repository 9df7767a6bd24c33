"""A store of logs on the test tables: appends, the index of keys, merging, and readers in between."""

import pytest

from scoutlake.plans.common import load
from scoutlake.sources.store import Store, index_rows
from tests.conftest import data_dir, rows_of_spark

LOGS = ["search_log", "score_log", "research_log"]


def whole_index(spark, d):
    tables = [index_rows(name, load(spark, d, name)) for name in LOGS]
    return rows_of_spark(tables[0].union(tables[1]).union(tables[2]))


@pytest.mark.parametrize("cuts", [[10**9], [40, 41, 300, 10**9]])
def test_index_is_the_same_however_lines_arrive(spark, out_dir, cuts):
    d = data_dir("0.001")
    store = Store(spark, f"{out_dir}/store")
    for name in LOGS:
        log, before = load(spark, d, name), -1
        for cut in cuts:
            part = log.filter(f"seq > {before} and seq <= {cut}")
            store.append(name, part)
            store.append(name, part)  # arrives twice
            before = cut
    want = whole_index(spark, d)
    assert rows_of_spark(store.key_index()) == want
    before = {name: store.read(name, load(spark, d, name).schema) for name in LOGS}
    store.merge_files()
    assert rows_of_spark(store.key_index()) == want
    for name in LOGS:
        rows = rows_of_spark(load(spark, d, name))
        merged = store.read(name, load(spark, d, name).schema)
        assert len(merged.inputFiles()) == 1 and rows_of_spark(merged) == rows
        assert rows_of_spark(before[name]) == rows  # a reader that began before the merge


def test_lookups_read_only_the_folders_of_their_keys(spark, out_dir):
    store = Store(spark, f"{out_dir}/store")
    store.append("search_log", load(spark, data_dir("0.001"), "search_log"))
    key = store.key_index().first()["rcid"]
    found = store.key_index("search_log", spark.createDataFrame([(key,)], "rcid long"))
    assert {r.rcid for r in found.collect()} == {key}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [(bucket" in plan


def test_second_writer_fails(spark, out_dir):
    """Two jobs that started from the same version can't both make the next one."""
    store = Store(spark, f"{out_dir}/store")
    log = load(spark, data_dir("0.001"), "score_log")
    store.append("score_log", log.filter("seq < 20"))
    number, version = store._newest()
    store.append("score_log", log)
    with pytest.raises(RuntimeError, match="same time"):
        store._commit(number, version)
    assert rows_of_spark(store.read("score_log", log.schema)) == rows_of_spark(log)
