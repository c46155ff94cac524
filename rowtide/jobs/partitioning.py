"""Jobs that partition a change table into ranges for parallel reads and report their sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.billing import ADJUSTMENTS, THREE_POLL_BATCH_RULE, BillingContext
from rowtide.operators.changes import format_changes
from rowtide.plans.partitions import (
    DEFAULT_PARALLELISM,
    KeyRanges,
    category_ranges,
    chunked_ranges,
    equal_ranges,
    estimated_cuts,
)
from rowtide.scratch import write_and_read
from rowtide.sources import BatchRule
from rowtide.streaming import AppendSink, ChangeStream


def partition_by_distinct_values(
    spark: SparkSession, data_dir: str, *, parallelism: int = DEFAULT_PARALLELISM
) -> DataFrame:
    """Preview a parallel read of the customer change log, partitioned by its key cast to string.

    Distinct keys are sorted and split into fixed-size chunks. Returns one row per chunk with its
    bounds and row count. Null keys go to partition 0.
    """
    changes = BillingContext(spark, data_dir).table("customer_changes")
    chunks = chunked_ranges(changes, F.col("c_custkey").cast("string"), parallelism)
    return chunks.withColumnsRenamed(
        {"lower_bound": "first_value", "upper_bound": "last_value"}
    )


def partition_equal_ranges(
    spark: SparkSession, data_dir: str, *, n_parts: int = DEFAULT_PARALLELISM
) -> DataFrame:
    """Preview a parallel read of the adjustment change log with equal distinct id counts per range.

    Returns one row per range. ``n_rows`` shows the skew that hot keys would cause across readers.
    Null ids go to partition 0.
    """
    return equal_ranges(
        BillingContext(spark, data_dir).table("adjustment_changes"), "adj_id", n_parts
    )


def partition_bounds_approx(
    spark: SparkSession, data_dir: str, *, n_parts: int = DEFAULT_PARALLELISM
) -> DataFrame:
    """Estimate, in one pass, the id boundaries that split the adjustment log evenly by row count.

    Returns one row per boundary. Several boundaries may fall on the same hot key.
    """
    return estimated_cuts(
        BillingContext(spark, data_dir).table("adjustment_changes"), "adj_id", n_parts
    )


def partition_ranges_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the id ranges per posting month are suitable as partition bounds.

    Returns one row per month in the target table, with the number of changes in its range and the
    number of other ranges it overlaps.
    """
    target, changes = BillingContext(spark, data_dir).tables(
        "adjustment_target", "adjustment_changes"
    )
    month = F.trunc("post_dt", "month").alias("post_month")
    return category_ranges(target, month, "adj_id", changes)


def partition_by_date_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    column: str = "post_dt",
    n_parts: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Write the adjustment change log partitioned by posting date range.

    Each range has roughly the same number of distinct dates, and null dates go to partition 0. Set
    ``column`` to partition by a different column. Returns every row with its ``part_no``.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    changes = billing.table("adjustment_changes")
    partitioned_df = KeyRanges.from_values(changes.select(column), n_parts).with_part(
        changes, column
    )
    formatted_df = format_changes(partitioned_df, ADJUSTMENTS)
    stored_df = write_and_read(
        formatted_df, billing.warehouse.output_folder("parts"), ["part_no"]
    )
    return stored_df.select("part_no", *formatted_df.drop("part_no").columns)


def partition_cached_ranges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_parts: int = DEFAULT_PARALLELISM,
    batch_rule: BatchRule = THREE_POLL_BATCH_RULE,
) -> DataFrame:
    """Report how later batches distribute over key ranges computed once from the customer table.

    Returns one row per batch and non-empty range. Keys above the table's maximum go to the last
    range, and null keys go to partition 0.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    ranges = KeyRanges.from_values(
        billing.table("customer_target").select("c_custkey"), n_parts
    )

    def compute_partition_stats(df: DataFrame) -> DataFrame:
        return (
            ranges.with_part(df, "c_custkey")
            .groupBy("part_no")
            .agg(
                F.count("*").alias("n_rows"),
                F.min("c_custkey").alias("min_key"),
                F.max("c_custkey").alias("max_key"),
            )
        )

    source = billing.changes("customer_changes", batch_rule)
    stats_table = billing.warehouse.table("range_loads")
    sink = AppendSink(
        stats_table, compute_partition_stats, batch_column="batch_no"
    ).with_table_for(source)
    ChangeStream(source, sink, billing.warehouse, app_name="range_loads").catch_up()
    return stats_table.read()
