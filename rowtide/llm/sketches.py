"""Mergeable quantile sketches stored as DataFrames (Masson, Rim and Lee, "DDSketch", 2019).

A sketch is a histogram with logarithmically spaced buckets: one row per group and ``bucket``, with
its count ``n``. Quantile estimates have a relative error of at most 1%. Merging sums the counts, so
it is lossless and order-independent. For values up to a billion, a group has fewer than 2,000
buckets regardless of its row count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Smaller values, including zero, are clamped to this value's bucket.
MIN_INDEXABLE_VALUE = 1e-6


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a sketch of the non-null values in each group."""
    bucket = F.ceil(
        F.ln(F.greatest(value_col, F.lit(MIN_INDEXABLE_VALUE)))
        / math.log(BUCKET_GROWTH_FACTOR)
    )
    grouped = df.filter(F.isnotnull(value_col)).groupBy(
        *group_cols, bucket.alias("bucket")
    )
    return grouped.agg(F.count("*").alias("n"))


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same values in ``group_cols``."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count ``n`` and one column per named quantile."""
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    bucket_value = (
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = [
        F.min(F.when(F.col("reached") >= quantile, bucket_value)).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n"), *estimates)
    )
