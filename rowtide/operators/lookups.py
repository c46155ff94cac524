"""Point lookups on a keyed table and marker row detection in a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.lsn import hex_text
from rowtide.layout import ChangeLayout
from rowtide.operators.changes import filter_applicable_changes, newest_first
from rowtide.operators.frames import union_by_name
from rowtide.operators.skew import salted_join, top_row_per_key


def point_lookups(
    requests: DataFrame, df: DataFrame, column: str, optional_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows matching each request on ``column`` and its non-null ``optional_cols``.

    A null in ``df`` never satisfies a filter. The result contains the remaining request columns,
    followed by the columns of ``df``.

    Comparing all requests and rows that share a ``column`` value would take quadratic time.
    Instead, each row is replicated once per filter combination requested for its value, with
    unused filter columns masked to null. An equi-join on all filters then finds the exact matches.
    """
    passthrough_cols = [
        name for name in requests.columns if name not in (column, *optional_cols)
    ]
    keyed_requests = requests.select(
        *passthrough_cols,
        column,
        F.array(*map(F.isnotnull, optional_cols)).alias("_given"),
        F.struct(column, *optional_cols).alias("_wanted"),
    )
    masked_cols = [
        F.when(F.col("_given")[index], F.col(name)).alias(name)
        for index, name in enumerate(optional_cols)
    ]
    candidates = df.join(
        keyed_requests.select(column, "_given").distinct(), column
    ).select(*df.columns, "_given", F.struct(column, *masked_cols).alias("_wanted"))
    return (
        keyed_requests.drop(column)
        .join(candidates, ["_given", "_wanted"])
        .select(*passthrough_cols, *df.columns)
    )


def first_sightings(
    changes: DataFrame, layout: ChangeLayout, requests: DataFrame, column: str
) -> DataFrame:
    """Find the first commit that makes a row visible for each requested value of key ``column``.

    ``seen_at`` holds the offset. Rows inserted and deleted in the same transaction are ignored.
    """
    writes = filter_applicable_changes(changes, layout).select(
        *layout.keys, *layout.position
    )
    net_changes = top_row_per_key(
        writes, [*layout.keys, layout.lsn], newest_first(layout)
    )
    first_seen = (
        net_changes.filter(layout.is_upsert)
        .groupBy(column)
        .agg(F.min(layout.lsn).alias("seen_at"))
    )
    return first_seen.join(requests.select(column).distinct(), column, "left_semi")


def marker_status(
    requests: DataFrame, initial_load: DataFrame, first_seen: DataFrame, column: str
) -> DataFrame:
    """Add the visibility status of each request's marker row, matched on ``column``.

    ``status`` is ``present`` if the value is in ``initial_load``, ``arrived`` if it is only in
    ``first_seen``, and ``never`` otherwise. ``visible_lsn`` is the LSN at which it first arrived.
    """
    initial_markers = initial_load.select(column, F.lit(True).alias("_held"))
    known_markers = (
        union_by_name([initial_markers, first_seen])
        .groupBy(column)
        .agg(F.bool_or("_held").alias("_held"), F.min("seen_at").alias("seen_at"))
    )
    status = (
        F.when(F.col("_held"), "present")
        .when(F.isnotnull("seen_at"), "arrived")
        .otherwise("never")
    )
    return salted_join(requests, known_markers, [column], "left").select(
        *requests.columns,
        status.alias("status"),
        F.when(F.isnull("_held"), hex_text("seen_at")).alias("visible_lsn"),
    )
