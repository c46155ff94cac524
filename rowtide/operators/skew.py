"""Per-key operations that preserve parallelism on skewed data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HotKeys = Mapping[int, int]
"""Maps each hot key's hash to its number of salt buckets."""

NO_HOT_KEYS: HotKeys = {}

ROWS_PER_SAMPLED_ROW = 100
MIN_HOT_ROWS = 1_000
MAX_ROWS_PER_SALT = 500_000
SALTS_PER_CORE = 4
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Spark plans this pattern with a partial ``WindowGroupLimit`` before the shuffle, so each task
    emits one row per key and hot keys do not create skewed partitions. Unlike ``max_by`` over a
    struct, it also allows unused columns to be pruned from the scan.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> HotKeys:
    """Sample ``df`` to find keys with too many rows for one task, and return their salt counts.

    For pre-aggregated input, ``weight`` names the column containing the row counts.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    frequent_keys = (
        df.filter(F.rand(seed=0) * ROWS_PER_SAMPLED_ROW < row_weight)
        .rollup(F.xxhash64(*keys))
        .agg(F.sum(F.greatest(row_weight, F.lit(ROWS_PER_SAMPLED_ROW))).alias("n_rows"))
        .filter(F.col("n_rows") >= MIN_HOT_ROWS)
        .orderBy(F.desc("n_rows"))
    )
    estimated_counts = dict(frequent_keys.take(MAX_HOT_KEYS + 1))
    n_rows = estimated_counts.pop(None, 0)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    rows_per_salt = min(MAX_ROWS_PER_SALT, n_rows / (n_cores * SALTS_PER_CORE))
    return {
        key_hash: math.ceil(count / rows_per_salt)
        for key_hash, count in estimated_counts.items()
        if count > rows_per_salt
    }


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` with one row per key.

    Hot keys are salted by input partition ID, which distributes even exact duplicates. Only their
    lookup rows are replicated for each salt. ``hot_keys`` is detected automatically by default and
    does not affect the result. ``how`` must be an inner or left (outer, semi, anti) join type.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(df, join_keys)
    if not hot_keys:
        return df.join(lookup, list(join_keys), how)
    key_hash = F.xxhash64(*join_keys)
    salt_counts = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<bigint>"), F.lit(list(hot_keys.values()))
    )
    n_salts = F.when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(1)
    salted = df.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")
