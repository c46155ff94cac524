"""The stream source interface and its implementation for Parquet and catalog tables."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide import files
from rowtide.functions.values import typed_literal
from rowtide.layout import COMMIT_TIME
from rowtide.operators.changes import filter_offset_range, with_commit_time
from rowtide.operators.skew import NO_HOT_KEYS, find_hot_keys
from rowtide.plans.transactions import transaction_sizes
from rowtide.scratch import new_folder, write_and_read
from rowtide.sources.rules import Backlog, Offset, RowBudget
from rowtide.sources.spec import SourceSpec
from rowtide.sources.staging import (
    FILE_NO,
    partition_into_files,
    compute_file_boundaries,
)

Loader = Callable[[], DataFrame]
"""Returns the current state of a table on each call."""

OffsetRange = tuple[Offset | None, Offset]
"""An (exclusive start, inclusive end) offset range. A start of None means from the beginning."""

MIN_ROWS_TO_SALT = 50_000
# Each file is read by a single task, so it shouldn't span many batches.
ROWS_PER_STAGED_FILE = 100_000
# Files shrink, down to this minimum, so that every core has one to write.
MIN_ROWS_PER_STAGED_FILE = 10_000


def parquet_table(spark: SparkSession, path: str) -> Loader:
    """Return a Parquet loader that infers the schema once and picks up new files on every load."""
    schema = spark.read.parquet(path).schema
    return lambda: spark.read.schema(schema).parquet(path)


class Source(ABC):
    """A table that is read in ranges of its offset column.

    Output rows include the offset as text. If ``commit_times`` loads the database's mapping from
    ``start_lsn`` to ``tran_end_time``, they also include their commit time in ``lsn_time``.
    """

    is_costly_to_reread = False
    _brings_offset_text = False

    def __init__(
        self,
        name: str,
        spec: SourceSpec,
        loader: Loader,
        commit_times: Loader | None = None,
    ) -> None:
        self.name = name
        self._load = loader
        self._load_times = commit_times or (lambda: None)
        self._large_transactions = NO_HOT_KEYS
        self._refresh()
        self.spec = spec.for_columns(self._table.columns)
        if self.spec.offset_column not in self._table.columns:
            raise ValueError(f"{name} has no offset column {spec.offset_column}")
        self.spark = self._table.sparkSession
        self._offset_type = self._table.schema[self.spec.offset_column].dataType

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.name!r})"

    @property
    def schema(self) -> StructType:
        """The schema of the rows that :meth:`read` returns."""
        return self.no_rows().schema

    def no_rows(self) -> DataFrame:
        """Return an empty batch, useful for inferring a transformation's output schema."""
        return self._project(self._table, None, None).limit(0)

    def poll(
        self, after: Offset | None, through: Offset | None = None
    ) -> Backlog | None:
        """Refresh the source and return the backlog in the range, or None if it is empty."""
        self._refresh()
        first, last, n_rows = self._extent(after, through)
        if not n_rows:
            return None
        weights = self._weights(after, last, n_rows)
        self._large_transactions = NO_HOT_KEYS
        if self._times is not None and n_rows >= MIN_ROWS_TO_SALT:
            self._large_transactions = find_hot_keys(
                weights, ["offset"], weight="n_rows"
            )

        def count_consumed() -> int:
            return self._table.filter(
                F.col(self.spec.offset_column) == self.literal(after)
            ).count()

        return Backlog(after, first, last, n_rows, weights, count_consumed)

    def read(
        self, after: Offset | None = None, through: Offset | None = None
    ) -> DataFrame:
        """Read the rows with ``after < offset <= through``; None means unbounded."""
        return self._project(self._scan(after, through), after, through)

    def release(self) -> None:
        """Release the resources held for the latest backlog once it has been read."""

    def is_staged(self, after: Offset | None, through: Offset | None) -> bool:
        """Return whether a range is read from an immutable staged copy instead of the source."""
        return False

    def literal(self, offset: Offset | None) -> Column | None:
        """Convert an offset to a literal of the offset column's type."""
        return None if offset is None else typed_literal(offset, self._offset_type)

    @abstractmethod
    def _extent(self, after: Offset | None, through: Offset | None) -> Row:
        """Return a range's minimum offset, maximum offset and row count."""

    @abstractmethod
    def _weights(self, after: Offset | None, through: Offset, n_rows: int) -> DataFrame:
        """Return (``offset``, ``n_rows``) weights for a range with the given total row count."""

    @abstractmethod
    def _scan(self, after: Offset | None, through: Offset | None) -> DataFrame:
        """Read a range with the table's original columns."""

    def _refresh(self) -> None:
        self._table, self._times = self._load(), self._load_times()

    def _in_range(
        self, df: DataFrame, column: str, after: Offset | None, through: Offset | None
    ) -> DataFrame:
        non_null_df = df.filter(F.isnotnull(column))
        return filter_offset_range(
            non_null_df, column, self.literal(after), self.literal(through)
        )

    def _project(
        self, df: DataFrame, after: Offset | None, through: Offset | None
    ) -> DataFrame:
        spec = self.spec
        derived_columns = [self.spec.text_column]
        if not self._brings_offset_text:
            offset_text = spec.offset_format.column_to_text(F.col(spec.offset_column))
            df = df.withColumn(spec.text_column, offset_text)
        if self._times is not None:
            lsn_times = self._in_range(self._times, "start_lsn", after, through)
            df = with_commit_time(
                df, lsn_times, spec.offset_column, self._large_transactions
            )
            derived_columns.append(COMMIT_TIME)
        return df.select(*spec.columns, *derived_columns) if spec.columns else df


class TableSource(Source):
    """A source backed by any table that Spark can load, such as :func:`parquet_table`.

    Ranges are read with predicate pushdown, which skips little data unless the files are sorted
    by offset. With ``stage_backlog``, each backlog is first staged to the shared folder in offset
    order, and a batch reads only the files that overlap its range. Under a row budget, the staged
    backlog's transaction sizes are computed once and reused for polling and planning. The staged
    files and counts are deleted after use.
    """

    def __init__(
        self,
        name: str,
        spec: SourceSpec,
        loader: Loader,
        commit_times: Loader | None = None,
        *,
        stage_backlog: bool = False,
    ) -> None:
        super().__init__(name, spec, loader, commit_times)
        self._stage_backlog = stage_backlog
        self._keeps_counts = stage_backlog and isinstance(spec.batch_rule, RowBudget)
        self._copies = files.OwnedPaths(self.spark)
        self._counts = files.OwnedPaths(self.spark)
        self._sizes: DataFrame | None = None
        self._staged: OffsetRange | None = None
        self._staged_files: list[tuple[str, Offset, Offset]] = []

    def poll(
        self, after: Offset | None, through: Offset | None = None
    ) -> Backlog | None:
        backlog = super().poll(after, through)
        if not (backlog and self._stage_backlog):
            return backlog
        if not self.is_staged(after, backlog.last):
            self._stage(backlog)
        return replace(backlog, is_counted=self._keeps_counts)

    def release(self) -> None:
        self._unstage()
        self._counts.remove_all()

    def _unstage(self) -> None:
        self._staged, self._staged_files = None, []
        self._copies.remove_all()

    def _stage(self, backlog: Backlog) -> None:
        self._unstage()
        offset_column = self.spec.offset_column
        folder = new_folder(self.spark, "backlog")
        rows_per_core = backlog.n_rows / self.spark.sparkContext.defaultParallelism
        rows_per_file = min(
            max(rows_per_core, MIN_ROWS_PER_STAGED_FILE), ROWS_PER_STAGED_FILE
        )
        boundaries = compute_file_boundaries(
            backlog, math.ceil(backlog.n_rows / rows_per_file)
        )
        partitioned = partition_into_files(
            self._scan(backlog.after, backlog.last), offset_column, boundaries
        )
        partitioned.write.parquet(folder, partitionBy=FILE_NO)
        self._copies.add(folder)
        written_names = set(files.list_file_names(self.spark, folder))
        file_ranges = pairwise(
            [backlog.first, *[boundary.offset for boundary in boundaries], backlog.last]
        )
        self._staged = backlog.after, backlog.last
        self._staged_files = [
            (f"{folder}/{name}", first, last)
            for file_no, (first, last) in enumerate(file_ranges)
            if (name := f"{FILE_NO}={file_no}") in written_names
        ]

    def is_staged(self, after: Offset | None, through: Offset | None) -> bool:
        if self._staged is None or through is None:
            return False
        start, end = self._staged
        return through <= end and (
            start is None or (after is not None and after >= start)
        )

    def _offsets(self, after: Offset | None, through: Offset | None) -> DataFrame:
        df = self._in_range(self._table, self.spec.offset_column, after, through)
        return df.select(self.spec.offset_column).toDF("offset")

    def _extent(self, after: Offset | None, through: Offset | None) -> Row:
        offsets = self._offsets(after, through)
        bounds = [F.min("offset"), F.max("offset")]
        if not self._keeps_counts:
            return offsets.agg(*bounds, F.count("*")).first()
        self._counts.remove_all()
        observation = Observation()
        folder = new_folder(self.spark, "counts")
        sizes = transaction_sizes(offsets, "offset").observe(
            observation, *bounds, F.sum("n_rows")
        )
        self._sizes = write_and_read(sizes, folder)
        self._counts.add(folder)
        return Row(**observation.get)

    def _weights(self, after: Offset | None, through: Offset, n_rows: int) -> DataFrame:
        if self._keeps_counts:
            return self._sizes
        return self._offsets(after, through).withColumn("n_rows", F.lit(1))

    def _scan(self, after: Offset | None, through: Offset | None) -> DataFrame:
        df = self._table
        if self.is_staged(after, through):
            paths = [
                path
                for path, first, last in self._staged_files
                if first <= through and (after is None or last > after)
            ]
            df = self.spark.read.schema(df.schema).parquet(*paths)
        return self._in_range(df, self.spec.offset_column, after, through)
