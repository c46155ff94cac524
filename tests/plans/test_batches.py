import random

import pytest

from rowtide.plans import batches
from rowtide.plans.batches import BudgetPolicy, split_into_batches, index_transactions
from rowtide.scratch import materialize
from tests.support import make_df

rng = random.Random(0)
LOGS = {
    "empty": [],
    "one transaction": [25],
    "bursty": [rng.choice([1, 1, 1, 2, 3, 5, 9, 10, 11, 450]) for _ in range(400)],
    # With uniform sizes, batch chains from different start offsets never converge.
    "even": [3] * 700,
}


def reference_batch_plan(sizes, budget, policy, first_alone):
    """Return (batch_no, after, through, n_transactions, n_rows) tuples; offsets index ``sizes``."""
    plan = []
    for offset, size in enumerate(sizes):
        has_open_batch = len(plan) > (1 if first_alone else 0)
        required_budget = 1 if policy is BudgetPolicy.RANKED else size
        if policy is BudgetPolicy.INCLUSIVE and len(plan) > 1:
            required_budget += sizes[plan[-1][1]]
        if has_open_batch and plan[-1][4] + required_budget <= budget:
            batch_no, after_offset, _, n_transactions, n_rows = plan.pop()
            plan.append(
                (batch_no, after_offset, offset, n_transactions + 1, n_rows + size)
            )
        else:
            plan.append((len(plan), offset - 1 if plan else None, offset, 1, size))
    return plan


@pytest.fixture(scope="module")
def check():
    transaction_indexes = {
        name: materialize(
            index_transactions(make_df(enumerate(sizes), "offset int, n_rows bigint"))
        )
        for name, sizes in LOGS.items()
    }

    def assert_plan_matches_reference(
        log_name, budget, policy=BudgetPolicy.STRICT, first_alone=True
    ):
        sizes = LOGS[log_name]
        plan_df = split_into_batches(
            transaction_indexes[log_name],
            sum(sizes),
            budget,
            policy,
            first_alone=first_alone,
        )
        assert sorted(plan_df.collect()) == reference_batch_plan(
            sizes, budget, policy, first_alone
        )

    return assert_plan_matches_reference


@pytest.mark.parametrize("policy", BudgetPolicy)
@pytest.mark.parametrize("log", LOGS)
def test_batch_plan_matches_sequential_reference(check, log, policy):
    check(log, 10, policy)


@pytest.mark.parametrize("budget", [1, 450, 10**6])
def test_extreme_budgets(check, budget):
    check("bursty", budget, first_alone=False)


@pytest.mark.parametrize(
    ("log", "policy", "first_alone"),
    [
        ("bursty", BudgetPolicy.STRICT, True),
        ("bursty", BudgetPolicy.RANKED, False),
        ("even", BudgetPolicy.STRICT, False),
        ("bursty", BudgetPolicy.INCLUSIVE, True),
    ],
)
def test_multiple_block_levels(monkeypatch, check, log, policy, first_alone):
    monkeypatch.setattr(batches, "ROWS_PER_BLOCK", 50)
    check(log, 10, policy, first_alone)


@pytest.mark.parametrize("log", ["empty", "bursty"])
def test_budget_exceeding_block_size(monkeypatch, check, log):
    monkeypatch.setattr(batches, "ROWS_PER_BLOCK", 1000)
    check(log, 4000)


def test_budget_must_be_positive(check):
    with pytest.raises(ValueError, match="positive"):
        check("even", 0)
