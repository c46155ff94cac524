"""Cut an ordering into slices of about equal size, so that many tasks can share the work on it.

A sample only decides where the cuts fall. Every row is then processed, and no result depends
on which cuts were chosen. The cuts enter the plan as literals, so a task that is run again puts
each row in the same slice as before.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

ROWS_PER_SLICE = 500_000
SAMPLED_ROWS_PER_SLICE = 50


def with_bucket_index(
    rows: DataFrame,
    name: str,
    value: str,
    cuts: Sequence,
    as_array: Callable[[list], Column] = F.lit,
) -> DataFrame:
    """Add column ``name``: how many of the sorted ``cuts`` lie strictly below column ``value``.

    This is a binary search with one projection per bit of the answer, so it stays inside
    generated code however many cuts there are. A null value gets 0.
    """
    found = F.col(name)
    rows = rows.withColumn(name, F.lit(0))
    for bit in reversed(range(len(cuts).bit_length())):
        midpoints = as_array(list(cuts[2**bit - 1 :: 2 ** (bit + 1)]))
        above = F.when(F.get(midpoints, found) < F.col(value), 1).otherwise(0)
        rows = rows.withColumn(name, found * 2 + above)
    return rows


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted cuts through the values of some columns, each cut as the JSON text of one row."""

    schema: StructType
    cuts: list[str]

    @classmethod
    def of(cls, rows: DataFrame) -> SliceBoundaries:
        """Cut ``rows``, ordered by all of their columns, into at least one slice for each core."""
        n_rows = rows.count()
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_slices = max(n_rows // ROWS_PER_SLICE, n_cores)
        n_drawn = max(min(n_rows, n_slices * SAMPLED_ROWS_PER_SLICE), 1)
        drawn = rows.sample(n_drawn / max(n_rows, 1), seed=0)
        # The sample is itself sorted in slices, and only the cuts are collected.
        spread = drawn.repartitionByRange(
            math.ceil(n_drawn / ROWS_PER_SLICE), *rows.columns
        )
        place = F.monotonically_increasing_id().alias("place")
        as_text = F.to_json(F.struct("*"))
        in_order = spread.sortWithinPartitions(*rows.columns).select(as_text, place)
        cuts = in_order.filter(
            f"place > 0 AND place % {math.ceil(n_drawn / n_slices)} = 0"
        )
        return cls(rows.schema, [text for text, _ in cuts.collect()])

    def values(self, column: str) -> list:
        """An integer column's value at each cut. A frequent value is at many cuts."""
        return [json.loads(cut).get(column) for cut in self.cuts]

    def assign(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's slice number, which never falls as the ordering rises."""

        def as_array(cuts: list[str]) -> Column:
            return F.from_json(F.lit(f"[{','.join(cuts)}]"), ArrayType(self.schema))

        keyed = rows.withColumn("_sort_key", F.struct(*self.schema.names))
        return with_bucket_index(keyed, name, "_sort_key", self.cuts, as_array).drop(
            "_sort_key"
        )

    def distribute(self, rows: DataFrame, name: str) -> DataFrame:
        """Like :meth:`assign`, and shuffle each slice to the partition of its number."""
        return self.assign(rows, name).repartitionById(len(self.cuts) + 1, name)
