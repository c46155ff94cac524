"""Split a log into batches of whole transactions under a row budget.

Each batch starts where the previous one ended, so the problem looks sequential. However, a block
of the log depends on earlier blocks only for its *entry point*: which of its first few transactions
closes a batch. Each block therefore computes its end state for every candidate entry point. These
summaries form a shorter log with the same structure, which is solved recursively, and each block
is then scanned from its actual entry point. No task holds more than one block, which covers a few
budgets' worth of transactions regardless of the log's length.

Transactions and summaries are both *steps*. With the log's rows numbered from 1, a step has:

* ``reach``: the row that must fit in the current batch for the batch to continue past this step;
* ``n_closed``: the number of batches the step closes if that row doesn't fit;
* ``end``: the final transaction of the last of those batches;
* ``limit``: the last row that fits in the next batch.
"""

from __future__ import annotations

from collections.abc import Callable
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.values import integer_divide
from rowtide.operators.running import next_row, running_sum, with_running
from rowtide.scratch import materialize

DEFAULT_MAX_EVENTS = 50_000

ROWS_PER_BLOCK = 400_000
MIN_BUDGETS_PER_BLOCK = 4
MAX_BUDGETS_PER_BLOCK = 64

_ROW_POSITION_SENTINEL = 2**62


class BudgetPolicy(Enum):
    """How to handle a transaction that crosses the row budget."""

    STRICT = "strict"
    """Include a transaction in a batch only if all of its rows fit."""

    RANKED = "ranked"
    """Include a transaction if its first row fits, so the last one may exceed the budget."""

    INCLUSIVE = "inclusive"
    """Like strict, but the previous batch's last transaction also counts against the budget."""

    def rows_to_fit(self, n_rows: Column) -> Column:
        """Return how many of a transaction's ``n_rows`` must fit within the budget."""
        return F.when(n_rows > 0, 1) if self is BudgetPolicy.RANKED else n_rows


def index_transactions(sizes: DataFrame, *, is_stored: bool = False) -> DataFrame:
    """Prepare :func:`~rowtide.plans.transactions.transaction_sizes` for :func:`split_into_batches`.

    Adds inclusive running row and transaction counts, plus the next transaction's offset and size.
    ``sizes`` is read several times, so it is materialized first unless ``is_stored`` is set.
    """
    columns = {
        "running_rows": running_sum("n_rows"),
        "running_transactions": running_sum(F.lit(1)),
        "following": next_row("offset", "n_rows"),
    }
    return with_running(
        sizes if is_stored else materialize(sizes), columns, order=["offset"]
    )


def split_into_batches(
    index: DataFrame,
    n_rows: int,
    max_events: int = DEFAULT_MAX_EVENTS,
    policy: BudgetPolicy = BudgetPolicy.STRICT,
    *,
    first_alone: bool = True,
    n_spent: int = 0,
) -> DataFrame:
    """Return one row per batch: zero-based ``batch_no``, range (``after``, ``through``] and size.

    Every batch has at least one transaction, so an oversized transaction never blocks progress.

    Args:
        index: the result of :func:`index_transactions`.
        n_rows: the number of rows in the log.
        first_alone: whether batch 0 contains only the first transaction, as for a new consumer.
        n_spent: rows already counted against the budget of batch 0; ignored if ``first_alone``.
    """
    if max_events < 1:
        raise ValueError("the row budget must be positive")
    running_rows = F.col("running_rows")
    reach = F.nvl(
        running_rows + policy.rows_to_fit(F.col("following.n_rows")),
        F.lit(_ROW_POSITION_SENTINEL),
    )
    carryover_rows = F.col("n_rows") if policy is BudgetPolicy.INCLUSIVE else F.lit(0)
    steps = index.select(
        reach.alias("reach"),
        F.lit(1).cast("bigint").alias("n_closed"),
        F.struct("offset", "running_rows", "running_transactions").alias("end"),
        F.greatest(running_rows - carryover_rows + max_events, reach).alias("limit"),
    )
    if not first_alone:
        steps = steps.filter(F.col("reach") > max_events - n_spent)
    boundaries = _find_batch_boundaries(steps, max_events, max_events, n_rows)

    def batch_delta(column: str) -> Column:
        return F.col(f"end.{column}") - F.zeroifnull(f"previous_end.{column}")

    return boundaries.select(
        "batch_no",
        F.col("previous_end.offset").alias("after"),
        F.col("end.offset").alias("through"),
        batch_delta("running_transactions").alias("n_transactions"),
        batch_delta("running_rows").alias("n_rows"),
    )


def _find_batch_boundaries(
    steps: DataFrame, budget: int, step_width: int, n_rows: int
) -> DataFrame:
    """Find the steps that close a batch, in parallel. The first step always closes one.

    Any range of ``step_width`` log rows contains at most about ``budget`` steps.
    """
    fan_in = max(
        MIN_BUDGETS_PER_BLOCK, min(MAX_BUDGETS_PER_BLOCK, ROWS_PER_BLOCK // budget)
    )
    block_width = step_width * fan_in
    block = integer_divide(F.col("end.running_rows"), block_width).alias("block")
    blocks = steps.groupBy(block).agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("steps")
    )
    if n_rows < block_width:
        initial_state = {
            "reach": F.lit(0),
            "batch_no": F.lit(0).cast("bigint"),
            "previous_end": F.lit(None).cast(steps.schema["end"].dataType),
        }
        return _scan_blocks(blocks.withColumns(initial_state))

    blocks = materialize(blocks)
    entries = _find_batch_boundaries(
        _summarize_blocks(blocks, budget, block_width, fan_in),
        budget,
        block_width,
        n_rows,
    )
    return _scan_blocks(
        blocks.join(entries.select(block, "reach", "batch_no", "previous_end"), "block")
    )


def _scan_blocks(blocks: DataFrame) -> DataFrame:
    """Return each block's ``steps`` that close a batch, starting at the block's ``reach``.

    Each step gets the ``batch_no`` of the first batch it closes and the ``previous_end`` before
    that batch. The first such step inherits both values from the block.
    """

    def make_boundary(step: Column, batch_no: Column, previous_end: Column) -> Column:
        return step.withField("batch_no", batch_no).withField(
            "previous_end", previous_end
        )

    def append_if_boundary(acc: Column, step: Column) -> Column:
        previous = F.element_at(acc, -1)
        candidate = make_boundary(
            step, previous["batch_no"] + previous["n_closed"], previous["end"]
        )
        exceeds_limit = step["reach"] > previous["limit"]
        return F.when(exceeds_limit, F.array_append(acc, candidate)).otherwise(acc)

    entry = F.filter("steps", lambda step: step["reach"] >= F.col("reach"))[0]
    initial = F.array(
        make_boundary(F.col("entry"), F.col("batch_no"), F.col("previous_end"))
    )
    boundaries = F.aggregate("steps", initial, append_if_boundary).alias("kept")
    return (
        blocks.withColumn("entry", entry)
        .select(boundaries)
        .select(F.inline_outer("kept"))
    )


def _summarize_blocks(
    blocks: DataFrame, budget: int, block_width: int, fan_in: int
) -> DataFrame:
    """Return one step per candidate entry point of each block, summarizing the rest of the block.

    A batch that starts in an earlier block ends within one budget of this block's start, so the
    only candidates are the steps in that range and the one immediately after it.
    """
    steps = F.col("steps")
    strides = F.lit(
        [2**bit for bit in reversed(range((fan_in * (budget + 1)).bit_length()))]
    )
    # Under any policy, three consecutive batches contain more than one budget of rows.
    iterations = F.sequence(F.lit(0), F.lit(3 * fan_in + 3))

    def count_steps_within(
        limit: Column, finish: Callable[[Column], Column] | None = None
    ) -> Column:
        """Count the steps whose ``reach`` is at most ``limit``, using binary search."""

        def advance(count: Column, stride: Column) -> Column:
            is_within = F.get(steps, count + stride - 1)["reach"] <= limit
            return F.when(is_within, count + stride).otherwise(count)

        return F.aggregate(strides, F.lit(0), advance, finish)

    def extend_summary(summary: Column, _: Column) -> Column:
        """Extend a summary with the next step that closes a batch, if the block has one."""

        def merge_step(index: Column) -> Column:
            n_closed = summary["n_closed"] + steps[index]["n_closed"]
            return (
                steps[index]
                .withField("reach", summary["reach"])
                .withField("n_closed", n_closed)
            )

        has_next = summary["limit"] < F.element_at(steps, -1)["reach"]
        return F.when(
            has_next, count_steps_within(summary["limit"], merge_step)
        ).otherwise(summary)

    entries = F.slice(
        steps, 1, count_steps_within(F.col("block") * block_width + budget) + 1
    )
    summaries = F.transform(
        entries, lambda entry: F.aggregate(iterations, entry, extend_summary)
    )
    return blocks.select(summaries.alias("summaries")).select(
        F.inline_outer("summaries")
    )
