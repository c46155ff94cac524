"""Detect benchmark items in documents, verbatim or with different numbers, names and units.

Uses built-in functions only. Both sides are normalized to templates (``rowtide.llm.templates``) and
joined on the hashes of their token windows (n-grams). Matches with the same offset between document
and item form an *alignment*. An alignment is *consistent* if each of the item's slot values always
maps to the same replacement and distinct names stay distinct, meaning that the document contains
the same question with different parameters. A window counts if it is verbatim or its alignment is
consistent, and a document contains an item if those windows cover enough of the item.

Edge cases: null or empty texts, and null or too short items, never match. Each row is evaluated
independently, even if its id is null or duplicated. Duplicate items count once, and different items
that share an id are matched separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.columns import bind_once, null_to_empty, row_key, window_hashes
from rowtide.llm.templates import NAME, slot_types, slot_value, to_template, tokenize
from rowtide.operators.skew import find_hot_keys, salted_join
from rowtide.scratch import materialize

# Maximum number of window hashes or positions to broadcast, at tens of bytes each.
# Larger inputs use a shuffle join.
MAX_BROADCAST_ENTRIES = 5_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: window size in tokens. A shorter item with at least ``min_item_tokens`` tokens is
            treated as a single window.
        min_fixed_words: a window with fewer non-slot words only counts if it matches verbatim.
        enough_tokens, enough_share: minimum coverage of an item, as a token count and as a
            fraction. Meeting either one is sufficient.
    """

    window: int = 8
    min_item_tokens: int = 6
    min_fixed_words: int = 3
    enough_tokens: int = 13
    enough_share: float = 0.6


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the matched benchmark ``items``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each match reports the item id, the
    ``n_tokens`` covered, their ``share`` of the item, and whether it is ``reparameterised``.
    """
    item = F.struct("item_id", "n_tokens", "share", "reparameterised")
    grouped_leaks = _find_leaks(docs, benchmark, config).groupBy("row_key")
    items_per_doc = grouped_leaks.agg(F.sort_array(F.collect_list(item)).alias("items"))
    return (
        docs.select(row_key().alias("row_key"))
        .join(items_per_doc, "row_key", "left")
        .select(
            "row_key.doc_id",
            F.isnotnull("items").alias("contaminated"),
            F.nvl("items", F.array()).alias("items"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark item, preserving all columns."""
    leak_keys = materialize(
        _find_leaks(docs, benchmark, config).select("row_key").distinct()
    )
    keyed_docs = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    return keyed_docs.join(leak_keys, "row_key", "left_anti").select("row.*")


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair."""
    item_windows = materialize(_build_item_windows(benchmark, config))
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    widths = sorted(counts_by_width) or [config.window]
    texts = docs.select(row_key().alias("row_key"), null_to_empty("text").alias("text"))

    # Join the full set of windows on hashes alone, then fetch tokens only for the matches.
    doc_windows = _build_hashed_windows(
        texts.withColumn("tokens", tokenize(F.col("text"))), widths, ["row_key"]
    )
    item_hashes = _broadcast_if_small(
        item_windows.select("hash").distinct(), sum(counts_by_width.values())
    )
    hits = materialize(doc_windows.join(item_hashes, "hash", "left_semi"))
    hit_struct = F.struct("width", "at", "hash")
    hits_per_doc = hits.groupBy("row_key").agg(F.collect_set(hit_struct).alias("hits"))
    candidates = texts.join(_broadcast_if_small(hits_per_doc, hits.count()), "row_key")

    def attach_tokens(tokens: Column) -> Column:
        return F.transform(
            "hits", lambda h: h.withField("found", _values(tokens, h.at, h.width))
        )

    hit_windows = candidates.select(
        "row_key", F.inline(bind_once(tokenize(F.col("text")), attach_tokens))
    )
    # Salt the join: every window of an item quoted by many documents is a hot key.
    join_keys = ["hash", "width"]
    matches = salted_join(
        hit_windows, item_windows, join_keys, "inner", find_hot_keys(hits, join_keys)
    )
    return _filter_items_by_coverage(_aggregate_alignments(matches), config)


def _broadcast_if_small(df: DataFrame, n_entries: int) -> DataFrame:
    return F.broadcast(df) if n_entries <= MAX_BROADCAST_ENTRIES else df


def _build_hashed_windows(
    rows: DataFrame, widths: Sequence[int], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode ``tokens`` into windows with a ``width``, position (``at``) and template ``hash``."""

    def hash_by_width(template: Column) -> Column:
        return F.array(
            *(
                F.struct(
                    F.lit(n).alias("width"), window_hashes(template, n).alias("all")
                )
                for n in widths
            )
        )

    hashed = rows.select(
        *keep_cols, F.inline(bind_once(to_template("tokens"), hash_by_width))
    )
    return hashed.select(*keep_cols, "width", F.posexplode("all").alias("at", "hash"))


def _values(tokens: Column, start: Column, width: Column) -> Column:
    return F.transform(
        F.sequence(start, start + width - 1), lambda i: slot_value(tokens[i])
    )


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build each item's windows with their token values (``asked``) and slot types (``slots``).

    Names are detected by capitalization, so a lowercased or mid-sentence copy may have a different
    template. Both variants are included, but ``may_vary`` is only set for the original form.
    """
    text = null_to_empty("text")
    tokens = F.col("tokens")
    start = F.col("at")
    width = F.col("width")
    mid_sentence = F.filter(tokenize(F.concat(F.lit("a "), text)), lambda _, i: i > 0)
    variants = F.posexplode(
        F.array(tokenize(text), tokenize(F.lower(text)), mid_sentence)
    )
    items = (
        benchmark.select("item_id", variants.alias("form", "tokens"))
        .groupBy("item_id", "tokens")
        .agg((F.min("form") == 0).alias("is_written"))
        .withColumn("types", slot_types("tokens"))
    )
    widths = range(min(config.min_item_tokens, config.window), config.window + 1)
    item = F.struct(
        "item_id", F.xxhash64(tokens).alias("form"), F.size(tokens).alias("size")
    )
    slots = F.slice("types", start + 1, width)
    has_min_fixed_words = (
        width - F.size(F.array_compact(slots)) >= config.min_fixed_words
    )
    return (
        _build_hashed_windows(items, widths, items.columns)
        .filter(width == F.least(F.size(tokens), F.lit(config.window)))
        .select(
            item.alias("item"),
            start.alias("item_at"),
            "width",
            "hash",
            _values(tokens, start, width).alias("asked"),
            slots.alias("slots"),
            (F.col("is_written") & has_min_fixed_words).alias("may_vary"),
        )
    )


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Compute each alignment's ``covered`` item positions and whether any value ``changed``.

    Group size is bounded by the item length, regardless of document length.
    """
    is_verbatim = F.col("asked") == F.col("found")
    positions = F.sequence("item_at", F.col("item_at") + F.col("width") - 1)
    slot_bindings = F.filter(
        F.arrays_zip("slots", "asked", "found"), lambda x: x.slots.isNotNull()
    )
    alignments = (
        matches.filter(is_verbatim | F.col("may_vary"))
        .groupBy("row_key", "item", F.col("at") - F.col("item_at"))
        .agg(
            _array_union_agg(positions).alias("places"),
            _array_union_agg(F.when(is_verbatim, positions)).alias("verbatim_places"),
            _array_union_agg(slot_bindings).alias("fillings"),
            F.bool_or(~is_verbatim).alias("differs"),
        )
    )

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    name_bindings = F.filter("fillings", lambda x: x.slots == NAME)
    is_consistent = all_distinct(F.col("fillings.asked")) & all_distinct(
        name_bindings["found"]
    )
    covered = F.when(is_consistent, F.col("places")).otherwise(F.col("verbatim_places"))
    changed = is_consistent & F.col("differs")
    return alignments.select(
        "row_key", "item", covered.alias("covered"), changed.alias("changed")
    )


def _filter_items_by_coverage(alignments: DataFrame, config: MatchConfig) -> DataFrame:
    n_tokens = F.col("n_tokens")
    coverage = n_tokens / F.col("item.size")
    best_match = F.max(F.struct(coverage.alias("share"), n_tokens, "reparameterised"))
    return (
        alignments.groupBy("row_key", "item")
        .agg(
            F.size(_array_union_agg(F.col("covered"))).alias("n_tokens"),
            F.bool_or("changed").alias("reparameterised"),
        )
        .filter((n_tokens >= config.enough_tokens) | (coverage >= config.enough_share))
        .groupBy("row_key", "item.item_id")
        .agg(best_match.alias("best"))
        .select("row_key", "item_id", "best.*")
    )


def _array_union_agg(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
