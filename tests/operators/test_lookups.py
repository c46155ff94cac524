import random

import pytest

from rowtide.layout import DELETE, INSERT
from rowtide.operators import intervals
from rowtide.operators.intervals import (
    range_join,
    with_interval_totals,
    with_overlap_counts,
)
from rowtide.operators.lookups import first_sightings, marker_status, point_lookups
from tests.support import LAYOUT, as_multiset, change, make_df, lsn_text, make_table_df

BOUNDS = ("low", "high")
INTERVAL_SCHEMA = "id int, low bigint, high bigint"

rng = random.Random(0)
POINTS = [
    (rng.choice([None, 7, 7, rng.randrange(100)]), position) for position in range(300)
]
INTERVALS = [
    (-1, -(2**63), 2**63 - 1),
    (-2, None, 50),
    (-3, 50, None),
    (-4, 7, 7),
    (-5, 7, 7),
    (-6, 200, 300),
    *[
        (interval_id, rng.randrange(100), rng.randrange(100))
        for interval_id in range(40)
    ],
]


def points_between(low, high):
    if None in (low, high):
        return []
    return sorted(
        point for point in POINTS if point[0] is not None and low <= point[0] <= high
    )


def test_interval_totals_match_brute_force_scan():
    points_df = make_df(POINTS, "value bigint, weight int")
    result_df = with_interval_totals(
        make_df(INTERVALS, INTERVAL_SCHEMA), BOUNDS, points_df, "value"
    )
    expected = [
        (*row, sum(weight for _, weight in points_between(*row[1:])))
        for row in INTERVALS
    ]
    assert as_multiset(result_df) == as_multiset(expected)


@pytest.mark.parametrize("rows_per_chunk", [7, 10_000])
def test_range_join_matches_brute_force_scan(monkeypatch, rows_per_chunk):
    monkeypatch.setattr(intervals, "ROWS_PER_CHUNK", rows_per_chunk)
    points_df = make_df(POINTS, "value bigint, place int")
    result_df = range_join(
        make_df(INTERVALS, INTERVAL_SCHEMA), BOUNDS, points_df, points_df.columns
    )
    expected = [
        (*row, row_no, *point)
        for row in INTERVALS
        for row_no, point in enumerate(points_between(*row[1:]), 1)
    ]
    assert as_multiset(result_df) == as_multiset(expected)


def test_overlap_counts_use_inclusive_bounds():
    valid_intervals = [row for row in INTERVALS if None not in row and row[1] <= row[2]]
    expected = [
        (
            *row,
            sum(low <= row[2] and row[1] <= high for _, low, high in valid_intervals)
            - 1,
        )
        for row in valid_intervals
    ]
    assert as_multiset(
        with_overlap_counts(make_df(valid_intervals, INTERVAL_SCHEMA), BOUNDS, "n")
    ) == as_multiset(expected)


def test_null_condition_is_wildcard_and_null_value_fails_non_null_conditions():
    rows = [
        (k, text, n)
        for k in (None, 1, 2)
        for text in (None, "", "a ")
        for n in (None, 0)
    ]
    requests = [
        (request_id, *row)
        for request_id, row in enumerate([*rows, (1, "A ", 0), (3, None, None)])
    ]
    expected = [
        (request_id, *row)
        for request_id, k, *conditions in requests
        for row in rows
        if k is not None
        and k == row[0]
        and all(
            condition in (None, value) for condition, value in zip(conditions, row[1:])
        )
    ]
    schema = "k int, text string, n int"
    requests_df = make_df(requests, f"id int, {schema}")
    assert as_multiset(
        point_lookups(requests_df, make_df(rows, schema), "k", ["text", "n"])
    ) == as_multiset(expected)


def test_point_lookups_without_conditions():
    requests_df = make_df([(1, 5), (2, 5), (3, 6)], "id int, k bigint")
    result_df = point_lookups(requests_df, make_table_df({5: "five"}), "k")
    assert as_multiset(result_df) == as_multiset([(1, 5, "five"), (2, 5, "five")])


def test_marker_arrives_at_first_commit_after_which_its_row_exists():
    log = [
        change(1, 1, INSERT, 1),
        change(1, 2, INSERT, 2),
        change(1, 3, DELETE, 2),
        change(2, 1, INSERT, 2),
        change(3, 1, DELETE, 2),
        change(3, 2, INSERT, 3),
        change(3, 3, DELETE, 3),
    ]
    markers_df = make_df([(1,), (2,), (3,), (None,)], "k bigint")
    first_seen_df = first_sightings(make_df(log), LAYOUT, markers_df, "k")
    assert as_multiset(
        marker_status(markers_df, make_table_df({1: "loaded"}), first_seen_df, "k")
    ) == as_multiset(
        [
            (1, "present", None),
            (2, "arrived", lsn_text(2)),
            (3, "never", None),
            (None, "never", None),
        ]
    )
