import pytest
from pyspark.sql import functions as F

from rowtide.operators.skew import salted_join, top_row_per_key
from tests.support import as_multiset, largest_task_share, explain_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, hot_key, hot_value):
    """Build a skewed DataFrame in which every second row has ``hot_key`` and ``hot_value``."""
    id_col, is_hot = F.col("id"), F.col("id") % 2 == 0
    return spark.range(0, 8000, numPartitions=64).select(
        F.when(is_hot, hot_key).otherwise(id_col).alias("k"),
        F.when(is_hot, hot_value).otherwise(id_col).alias("v"),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_key", [3, 4, None], ids=["matched", "unmatched", "null"])
def test_salted_join_matches_unsalted_join(spark, hot_key, how):
    skewed_df = make_skewed_df(spark, hot_key, F.col("id"))
    lookup_df = spark.range(0, 8000, 3).select(
        F.col("id").alias("k"), (-F.col("id")).alias("found")
    )
    assert as_multiset(salted_join(skewed_df, lookup_df, ["k"], how)) == as_multiset(
        skewed_df.join(lookup_df, "k", how)
    )


@pytest.mark.parametrize(
    "are_copies", [False, True], ids=["different rows", "exact copies"]
)
def test_salting_distributes_hot_key_across_tasks(spark, are_copies):
    skewed_df = make_skewed_df(spark, 0, F.lit(0) if are_copies else F.col("id"))
    lookup_df = skewed_df.groupBy("k").count()
    assert largest_task_share(skewed_df.join(lookup_df, "k")) >= 0.5
    assert largest_task_share(salted_join(skewed_df, lookup_df, ["k"], "inner")) < 0.25


def test_top_row_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = top_row_per_key(
        make_skewed_df(spark, 0, F.col("id")), ["k"], [F.desc("v")]
    )
    assert "row_number(), 1, Partial" in explain_plan(top_df)
    assert top_df.filter("k = 0").collect() == [(0, 7998)]
