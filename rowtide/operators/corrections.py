"""Repair change records with incomplete composite keys."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.skew import salted_join


def fill_missing_key_parts(
    changes: DataFrame, known_keys: DataFrame, anchor: str
) -> DataFrame:
    """Fill in the null key columns of each change that matches exactly one of ``known_keys``.

    The columns of ``known_keys`` define the key. Changes with a null ``anchor`` column are left as
    is. Each known key is exploded into one row per combination of null non-anchor columns, so that
    changes can be matched with an equi-join.
    """
    keys = known_keys.columns
    non_anchor_keys = [name for name in known_keys.columns if name != anchor]

    def mask_key(null_cols: tuple[str, ...]) -> Column:
        return F.struct(
            *(
                F.when(F.lit(key not in null_cols), F.col(key)).alias(key)
                for key in keys
            )
        )

    null_patterns = [
        cols
        for n in range(len(non_anchor_keys))
        for cols in combinations(non_anchor_keys, n + 1)
    ]
    candidates = (
        known_keys.dropna()
        .distinct()
        .join(changes.select(anchor).distinct(), anchor, "semi")
    )
    unambiguous_keys = (
        candidates.withColumn(
            "_damaged", F.explode(F.array(*map(mask_key, null_patterns or [()])))
        )
        .groupBy("_damaged")
        .agg(F.min(F.struct(*keys)).alias("_whole"), F.count("*").alias("_n_fitting"))
        .filter("_n_fitting = 1")
    )
    keyed_df = changes.withColumn("_damaged", F.struct(*keys))
    joined_df = salted_join(keyed_df, unambiguous_keys, ["_damaged"], "left")
    repaired_df = joined_df.withColumns(
        {key: F.coalesce(key, F.col("_whole")[key]) for key in keys}
    )
    return repaired_df.select(*changes.columns)
