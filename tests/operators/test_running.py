import random
from bisect import bisect_left
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from rowtide.operators.running import (
    WindowFrame,
    next_row,
    previous_row,
    running_max,
    running_min,
    running_sum,
    with_running,
)
from rowtide.operators.slices import with_bucket_index
from tests.support import as_multiset, make_df, largest_task_share


@pytest.mark.parametrize("n_cuts", [0, 1, 2, 7, 8, 21])
def test_bucket_index_matches_bisect_left(n_cuts):
    boundaries = sorted(random.Random(n_cuts).choices(range(30), k=n_cuts))
    df = make_df([(None,), *[(value,) for value in range(-1, 32)]], "value int")
    actual = dict(with_bucket_index(df, "n", "value", boundaries).collect())
    assert actual == {
        None: 0,
        **{value: bisect_left(boundaries, value) for value in range(-1, 32)},
    }


@pytest.mark.parametrize("n_rows", [0, 1, 3000])
@pytest.mark.parametrize("by", [[], ["k"]], ids=["whole table", "per key"])
def test_running_aggregates_match_sequential_reference(by, n_rows):
    rng = random.Random(n_rows)
    keys = ["hot"] * 30 + [None] * 10 + [str(i) for i in range(20)] if by else [None]
    rows = [
        (rng.choice(keys), position, rng.choice([None, rng.randint(-(10**6), 10**6)]))
        for position in range(n_rows)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: row[0] or ""), key=itemgetter(0)
    ):
        group_rows = list(group)
        for index, row in enumerate(group_rows):
            preceding, following = (
                [value for *_, value in frame if value is not None]
                for frame in (group_rows[:index], group_rows[index + 1 :])
            )
            total = sum(preceding) + (row[2] or 0)
            expected.append(
                (
                    *row,
                    total,
                    max(preceding, default=None),
                    min(following, default=None),
                )
            )

    columns = {
        "total": running_sum("value"),
        "greatest_before": running_max("value", WindowFrame.BEFORE),
        "least_after": running_min("value", WindowFrame.AFTER),
    }
    df = make_df(rng.sample(rows, n_rows), "k string, place int, value int")
    assert as_multiset(
        with_running(df, columns, order=["place"], by=by)
    ) == as_multiset(expected)


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_split_across_tasks(spark):
    skewed_df = spark.range(20_000).withColumn(
        "k", F.when(F.col("id") % 2 == 0, F.col("id"))
    )
    result_df = with_running(
        skewed_df, {"total": running_sum("id")}, order=["id"], by=["k"]
    )
    assert largest_task_share(result_df) < 0.2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_rows", [0, 2000])
def test_row_numbers_have_no_gaps_across_partitions(n_rows):
    values = random.Random(1).choices(range(500), k=n_rows)
    df = make_df([(value,) for value in values], "value int")
    numbered_df = with_running(df, {"row_no": running_sum(F.lit(1))}, order=["value"])
    assert numbered_df.select("row_no", "value").collect() == list(
        enumerate(sorted(values), 1)
    )


def test_previous_and_next_rows_span_slices_and_skip_duplicates():
    positions_by_key = {
        "hot": range(600),
        None: range(3),
        "copied": range(2),
        "alone": range(1),
    }
    rows = [
        (k, position) for k in positions_by_key for position in positions_by_key[k]
    ] * 2 + [("copied", 0)] * 600
    columns = {
        "previous": previous_row("place"),
        "next": next_row("place"),
        "row_no": running_sum(F.lit(1)),
    }
    df = make_df(rows, "k string, place int")
    result_df = with_running(df, columns, order=["place"], by=["k"], drop_copies=True)
    assert as_multiset(result_df) == as_multiset(
        (
            k,
            position,
            *[
                (adjacent,) if adjacent in positions else None
                for adjacent in (position - 1, position + 1)
            ],
            position + 1,
        )
        for k, positions in positions_by_key.items()
        for position in positions
    )
