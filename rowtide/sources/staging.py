"""Partition a backlog into files of roughly equal size, ordered by offset.

Spark's range partitioning would scan all rows to sample them, and doesn't expose its boundaries.
Here the boundaries are sampled from the backlog's weights, which also gives each file's bounds.
Rows within a transaction are ordered by a hash *salt*, so a very large one can span several files.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from rowtide.functions.values import typed_literal
from rowtide.operators.slices import ROWS_PER_SLICE, with_bucket_index
from rowtide.sources.rules import Backlog

FILE_NO = "_file_no"
# A power of two, so that it divides the first row ID of every partition of the sorted sample.
SAMPLED_ROWS_PER_FILE = 512


def compute_file_boundaries(backlog: Backlog, n_files: int) -> list[Row]:
    """Return the ``(offset, salt)`` upper bounds of about ``n_files`` files, omitting the last."""
    if n_files == 1:
        return []
    sample_size = n_files * SAMPLED_ROWS_PER_FILE
    # Sample each transaction in proportion to its row count, with stochastic rounding.
    n_samples = (
        F.col("n_rows") * (sample_size / backlog.n_rows) + F.rand(seed=0)
    ).cast("int")
    return (
        backlog.weights.select(
            F.explode(F.array_repeat("offset", n_samples)).alias("offset")
        )
        .withColumn("salt", F.hash(F.monotonically_increasing_id()))
        .repartitionByRange(math.ceil(sample_size / ROWS_PER_SLICE), "offset", "salt")
        .sortWithinPartitions("offset", "salt")
        .withColumn("row_id", F.monotonically_increasing_id())
        .filter(f"row_id > 0 AND row_id % {SAMPLED_ROWS_PER_FILE} = 0")
        .drop("row_id")
        .collect()
    )


def partition_into_files(
    df: DataFrame, offset_col: str, bounds: Sequence[Row]
) -> DataFrame:
    """Add a ``FILE_NO`` column, repartition by it and sort each partition by ``offset_col``."""
    offset_type = df.schema[offset_col].dataType

    def sort_key(offset: Column, salt: Column) -> Column:
        return F.struct(offset.alias("offset"), salt.alias("salt"))

    def to_array(bounds: list[Row]) -> Column:
        return F.array(
            *[
                sort_key(typed_literal(end, offset_type), F.lit(salt))
                for end, salt in bounds
            ]
        )

    # Hash the input partition ID too, so exact duplicates can get different salts.
    salt = F.hash(F.spark_partition_id(), *_hashable_columns(df))
    salted = df.withColumn("_place", sort_key(F.col(offset_col), salt))
    bucketed = with_bucket_index(salted, FILE_NO, "_place", bounds, to_array).drop(
        "_place"
    )
    return bucketed.repartitionById(len(bounds) + 1, FILE_NO).sortWithinPartitions(
        FILE_NO, offset_col
    )


def _hashable_columns(df: DataFrame) -> list[str]:
    """Return quoted binary, numeric and string column names. Spark can't hash types like maps."""
    return [
        f"`{field.name.replace('`', '``')}`"
        for field in df.schema
        if isinstance(field.dataType, BinaryType | NumericType | StringType)
    ]
