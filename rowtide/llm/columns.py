"""Document-level text column expressions shared by several operators.

All use only built-in Spark functions and run in O(n log n) or better for a text of length n.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_LENGTH = 32
_UTF32_BOM = b"\x00\x00\xfe\xff"


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a compact, non-null join key from ``doc_id`` and a hash of ``text`` and ``extra_cols``.

    Results are joined back to the input on this key, so they match the correct row even when ids
    are null or duplicated.
    """
    columns = [F.col(name) for name in ("text", *extra_cols)]
    digest = F.xxhash64(*columns, *(column.isNull() for column in columns))
    # Match the type read back from Parquet. A cast in the join would trigger another shuffle.
    return F.struct("doc_id", digest).cast("struct<doc_id: long, content: long>")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    The optimizer may inline a named column into a lambda, where it is re-evaluated per element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def window_hashes(items: Column, width: int) -> Column:
    """Compute a 64-bit hash for each sliding window of ``width`` items.

    The result is empty if there are fewer than ``width`` items. Hashes of shorter windows are
    combined pairwise into hashes of longer ones, in about log2(width) passes.
    """

    def combine_hashes(hashes: Column, distance: int) -> Column:
        shifted = F.slice(hashes, distance + 1, F.size(hashes))
        return F.transform(
            shifted, lambda right_hash, i: F.xxhash64(hashes[i], right_hash)
        )

    hashes, current_width = F.transform(items, lambda item: F.xxhash64(item)), 1
    while current_width < width:
        distance = min(current_width, width - current_width)
        hashes = bind_once(hashes, partial(combine_hashes, distance=distance))
        current_width += distance
    return hashes


def running_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - offset)))

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(steps, values, add_shifted)

    return bind_once(numbers, scan)


def find_matches(text: Column, pattern: Column) -> Column:
    """Find the leftmost non-overlapping matches of a Java regex that can't match the empty string.

    Each match is a struct of ``start`` and ``end`` (0-based code point offsets, end exclusive), the
    matched ``value``, and ``before``, a short preceding context that overlaps no other match.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            running_sums(strides),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -CONTEXT_LENGTH, CONTEXT_LENGTH).alias("before"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return bind_once(gaps, partial(build_matches, values))

    return bind_once(F.regexp_extract_all(text, pattern, 0), locate_matches)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span of ``text``, from ``start`` to ``end``, with its ``replacement``.

    ``spans`` must be a materialized column of sorted, non-overlapping spans. If there are none,
    the text is returned unchanged.
    """

    # UTF-32 is fixed-width, which allows random access by code point.
    def apply_replacements(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(_UTF32_BOM), segment), "UTF-32")

        def concat_gap_and_replacement(span: Column, i: Column) -> Column:
            gap = slice_text(F.zeroifnull(F.get(spans, i - 1)["end"]), span["start"])
            return F.concat(gap, span["replacement"])

        suffix = slice_text(F.element_at(spans, -1)["end"], F.length(text))
        return F.concat_ws("", F.transform(spans, concat_gap_and_replacement), suffix)

    return F.when(
        F.size(spans) > 0, bind_once(F.encode(text, "UTF-32"), apply_replacements)
    ).otherwise(text)
