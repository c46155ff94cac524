"""Rules that determine the end offsets of a backlog's batches.

A batch always ends at an offset, so no rule can split a transaction.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.files import OwnedPaths
from rowtide.plans.batches import (
    DEFAULT_MAX_EVENTS,
    BudgetPolicy,
    split_into_batches,
    index_transactions,
)
from rowtide.scratch import new_folder, temporary_steps, write_and_read

Offset = bytes | int | datetime | str

BATCHES_PER_PAGE = 100_000
SAMPLED_ROWS_PER_SHARE = 200


@dataclass(frozen=True)
class Backlog:
    """The result of polling past the offset ``after``: ``n_rows`` rows from ``first`` to ``last``.

    ``weights`` has the columns ``offset`` and ``n_rows``, and may contain duplicate offsets. If
    ``is_counted`` is set, it has one row per offset and stays materialized until the next poll or
    release. ``count_consumed`` counts the rows whose offset equals ``after``.
    """

    after: Offset | None
    first: Offset
    last: Offset
    n_rows: int
    weights: DataFrame
    count_consumed: Callable[[], int]
    is_counted: bool = False


BatchRule = Callable[[Backlog], Iterable[Offset]]
"""Returns the next batch end offsets in ascending order. Rows past the last are polled again."""


@dataclass(frozen=True)
class RowBudget:
    """Limit batches to ``max_events`` rows; a larger transaction gets its own batch.

    A consumer with no offset first gets a single-transaction batch, as a cheap test of its sink.
    Each backlog is planned once; the plan is materialized and read in pages. A planning task holds
    four budgets' worth of transactions, so use :class:`EqualShares` for budgets in the millions.
    """

    max_events: int = DEFAULT_MAX_EVENTS
    policy: BudgetPolicy = BudgetPolicy.STRICT

    def __post_init__(self) -> None:
        if self.max_events < 1:
            raise ValueError("the row budget must be positive")

    def __call__(self, backlog: Backlog) -> Iterable[Offset]:
        is_new_consumer = backlog.after is None
        recount_last = self.policy is BudgetPolicy.INCLUSIVE and not is_new_consumer
        n_spent = backlog.count_consumed() if recount_last else 0
        if n_spent + backlog.n_rows <= self.max_events:
            return [backlog.first, backlog.last] if is_new_consumer else [backlog.last]
        sizes = backlog.weights
        if not backlog.is_counted:
            sizes = sizes.groupBy("offset").agg(F.sum("n_rows").alias("n_rows"))
        with temporary_steps(sizes.sparkSession):
            batches = split_into_batches(
                index_transactions(sizes, is_stored=backlog.is_counted),
                backlog.n_rows,
                self.max_events,
                self.policy,
                first_alone=is_new_consumer,
                n_spent=n_spent,
            )
            folder = new_folder(sizes.sparkSession, "plan")
            return _iter_end_offsets(
                write_and_read(batches.select("batch_no", "through"), folder), folder
            )


def _iter_end_offsets(plan: DataFrame, folder: str) -> Iterator[Offset]:
    """Yield a newly written plan's end offsets, deleting its ``folder`` once all are fetched."""
    plan_paths = OwnedPaths(plan.sparkSession)
    plan_paths.add(folder)
    for page_start in count(0, BATCHES_PER_PAGE):
        page = plan.filter(
            F.col("batch_no").between(page_start, page_start + BATCHES_PER_PAGE - 1)
        )
        end_offsets = [row.through for row in sorted(page.collect())]
        if len(end_offsets) < BATCHES_PER_PAGE:
            break
        yield from end_offsets
    plan_paths.remove_all()
    yield from end_offsets


@dataclass(frozen=True)
class EqualShares:
    """Split into ``n_batches`` roughly equal batches, or more if they would exceed ``max_rows``.

    Use this rule to catch up on a large backlog: each batch is big enough to saturate the cluster,
    and a failure loses at most one batch of work. Boundaries are estimated by sampling offsets.
    """

    n_batches: int
    max_rows: int = 200_000_000

    def __post_init__(self) -> None:
        if self.n_batches < 1 or self.max_rows < 1:
            raise ValueError("the numbers of batches and of rows must be positive")

    def __call__(self, backlog: Backlog) -> list[Offset]:
        n_batches = max(self.n_batches, math.ceil(backlog.n_rows / self.max_rows))
        sample_fraction = n_batches * SAMPLED_ROWS_PER_SHARE / backlog.n_rows
        sample = backlog.weights.filter(
            F.rand(seed=0) < F.col("n_rows") * sample_fraction
        )
        offsets = [*sorted(row.offset for row in sample.collect()), backlog.last]
        return [
            offsets[(len(offsets) - 1) * i // n_batches]
            for i in range(1, n_batches + 1)
        ]


@dataclass(frozen=True)
class FixedEnds:
    """End batches at the given offsets, with a final batch for the remaining rows."""

    ends: Sequence[Offset]

    def __call__(self, backlog: Backlog) -> list[Offset]:
        return sorted([*self.ends, backlog.last])
