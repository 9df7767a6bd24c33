"""Budgets and starts of calls against plain searches, on figures made up for these tests."""

import itertools
import random

from scoutlake.plans import budget
from tests.conftest import data_dir


def test_plan_is_within_one_company_of_the_best():
    rnd = random.Random(5)
    for _ in range(300):
        offers = {p: [(f"{p}{i}", rnd.choice([0.0, 0.1, 0.5, 1.0, rnd.random()]), rnd.choice([0.0, 1.0, 3 * rnd.random()]))
                      for i in range(rnd.randint(0, 3))] for p in (4, 5)}
        counts = {4: rnd.randint(0, 4), 5: rnd.randint(1, 3)}
        money = rnd.random() * 4
        plan = budget.plan_budget(counts, offers, money)
        assert {p: sum(n for n, _ in parts) for p, parts in plan.items()} == counts
        flat = [(n, offer) for parts in plan.values() for n, offer in parts]
        assert sum(n * o[1] for n, o in flat) <= money
        choices = [[("", 0.0, 0.0), *offers[p]] for p, n in counts.items() for _ in range(n)]
        best = max(sum(o[2] for o in c) for c in itertools.product(*choices) if sum(o[1] for o in c) <= money)
        assert best - sum(n * o[2] for n, o in flat) <= max((o[2] for p in counts for o in offers[p]), default=0) + 1e-9


def test_budget_plan_covers_the_open_candidates(spark):
    rows = budget.budget_plan(spark, data_dir("0.01")).collect()
    assert rows and len({r.rcid for r in rows}) == len(rows)
    assert sum(r.expected_cost for r in rows) <= budget.BUDGET_PER_COMPANY * len(rows)
    assert any(r.preset for r in rows) and all((r.preset is None) == (r.expected_cost == r.expected_findings == 0) for r in rows)
