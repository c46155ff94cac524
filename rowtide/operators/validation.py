"""Validate rows against the constraints of a target table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.layout import AFTER_UPDATE, DELETE, ChangeLayout


@dataclass(frozen=True)
class TargetRules:
    """A target table's columns, non-key NOT NULL columns and maximum string lengths."""

    columns: Sequence[str]
    required: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)


def validate(
    changes: DataFrame, layout: ChangeLayout, rules: TargetRules
) -> tuple[DataFrame, DataFrame]:
    """Split the changes into valid rows and rows that the target would reject.

    Rejected rows get a ``problems`` column, an array of (``column_name``, ``reason``). Lengths are
    measured in Unicode code points, including trailing spaces.

    Raises:
        ValueError: if ``changes`` is missing a metadata column or a target column.
    """
    missing = [
        name
        for name in (*layout.metadata, *rules.columns)
        if name not in changes.columns
    ]
    if missing:
        raise ValueError(f"the change table lacks these columns: {', '.join(missing)}")
    checks = [
        (layout.op, "unknown_op", ~F.col(layout.op).between(DELETE, AFTER_UPDATE)),
        *[(name, "null_key", F.isnull(name)) for name in layout.keys],
        *[(name, "null_required", F.isnull(name)) for name in rules.required],
        *[
            (name, "too_long", F.length(name) > limit)
            for name, limit in rules.max_lengths.items()
        ],
    ]
    problems = [
        F.when(
            violated,
            F.struct(F.lit(name).alias("column_name"), F.lit(reason).alias("reason")),
        )
        for name, reason, violated in checks
    ]
    is_valid = F.isnull(F.coalesce(*problems))
    rejected = changes.filter(~is_valid).withColumn(
        "problems", F.array_compact(F.array(*problems))
    )
    return changes.filter(is_valid), rejected


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``df`` has a duplicate key or a null in any key column."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    if invalid_key := counts.filter(
        (F.col("n_rows") > 1) | ~ChangeLayout(tuple(keys)).has_key
    ).first():
        raise ValueError(f"keys must be unique and whole, but there is {invalid_key}")


def problem_report(rejected: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Return one row per rejected change and violation, with its row count in ``n_copies``."""
    return (
        rejected.select(*layout.position, F.inline("problems"))
        .groupBy(*layout.position, "column_name", "reason")
        .agg(F.count("*").alias("n_copies"))
        .select(*layout.position_text, layout.op, "column_name", "reason", "n_copies")
    )
