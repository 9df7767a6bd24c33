"""Whole campaigns over the test tables, also with a stop in each step."""

from collections import Counter

import pytest

from scoutlake.plans import analytics, campaign, research
from scoutlake.sources.store import Store
from tests.conftest import data_dir, rows_of_spark

STEPS = ["search_rows", "score_rows", "candidate_snapshot", "research_rows", "finding_rows"]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """The rows and the store of one campaign without a stop."""
    folder = str(tmp_path_factory.mktemp("campaign"))
    return campaign.research_campaign(spark, data_dir("0.001"), folder).collect(), Store(spark, folder)


def test_second_campaign_only_repeats_what_is_open(spark, finished):
    rows, store = finished
    done = {r.rcid for r in store.read("research_log", "rcid long, error string").collect() if not r.error}
    again = campaign.research_campaign(spark, data_dir("0.001"), store.root).collect()
    assert not any(r.searched or r.scored for r in again)
    assert not done & {r.rcid for r in again}
    assert store.read("runs", campaign.RUNS).count() == 2


@pytest.mark.parametrize("stopped", STEPS)
def test_campaign_goes_on_after_a_stop(spark, finished, out_dir, monkeypatch, stopped):
    def stop(*_):
        raise KeyboardInterrupt(stopped)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(campaign, stopped, stop)
        campaign.research_campaign(spark, data_dir("0.001"), out_dir)
    calls = Counter()
    for name in STEPS:
        real = getattr(campaign, name)
        monkeypatch.setattr(campaign, name, lambda *a, name=name, real=real: (calls.update([name]), real(*a))[1])
    rows = campaign.research_campaign(spark, data_dir("0.001"), out_dir).collect()
    assert list(calls) == STEPS[STEPS.index(stopped):]  # finished steps aren't made again
    assert sorted(map(repr, rows)) == sorted(map(repr, finished[0]))
