"""Quality rules whose thresholds adapt to each language and source. Built-in functions only.

Two fixed base rules reject texts that are too short or mostly repetition. For the others, signals
such as symbols per word are sketched for each language and source. A document fails a signal if it
lies outside its group's fences, which stand some interquartile ranges beyond the quartiles. Unlike
a cut at a percentile, fences reject nothing in a group that has no outliers. A group with few
documents takes the fences of its language, or else of the corpus, from the merged sketches.

Odd rows: a null text has no words and fails the base rules. A null language or source is a group
like any other. Every row is judged and counted by itself, whatever its id, and a value on a fence
passes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm import sketches
from rowtide.llm.columns import bind_once, null_to_empty, row_key, window_hashes
from rowtide.operators.skew import salted_join
from rowtide.scratch import materialize

# In Java's patterns, white space is the ASCII space, tab, line feed, vertical tab, form feed and
# carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
UPPERCASE_PATTERN = r"\p{Lu}+"
DIGIT_PATTERN = r"\d+"


@dataclass(frozen=True)
class Signal:
    """A ratio of two measures, of which high values are suspect, and low ones if ``two_sided``.

    ``min_spread`` stands in for a smaller interquartile range. Without it, a group in which most
    values are equal would reject every other value.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", min_spread=1.0, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", min_spread=0.03),
    Signal("capitals", "n_capitals", "word_chars", min_spread=0.08),
    Signal("digits", "n_digits", "word_chars", min_spread=0.12),
    Signal("echoes", "n_echoes", "n_words", min_spread=0.08),
    Signal("repeated_lines", "n_dup_lines", "n_lines", min_spread=0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """The base rules, the signals, and how their fences are set."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    signals: tuple[Signal, ...] = SIGNALS
    fence_spreads: float = 3.0
    min_group_size: int = 50


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """For each row its ``doc_id``, its measures, its ``failed_signals`` and whether it is ``kept``.

    ``earlier`` holds sketches of other documents, from :func:`sketch_signals`. They are merged with
    those of ``docs``, so that a new delivery is judged as a part of the whole corpus.
    """
    return (
        _apply_quality_rules(docs, rules, earlier)
        .select("key.doc_id", "*")
        .drop("key", "group")
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all of their columns."""
    rejected = materialize(
        _apply_quality_rules(docs, rules, earlier)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    rows = docs.select(
        row_key("lang", "source").alias("key"), F.struct("*").alias("row")
    )
    # The rejections grow with the corpus, so they are never broadcast.
    return rows.join(rejected.hint("merge"), "key", "left_anti").select("row.*")


def compute_text_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Count what the rules look at, in one pass over the texts.

    ``n_lines`` are those with a word and ``n_dup_lines`` those of them that equal an earlier one.
    ``n_repeat_words`` lie in a window of words that the text has more than once, and ``n_echoes``
    equal the word before them.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def n_characters(pattern: str) -> Column:
        return F.length(F.concat_ws("", F.regexp_extract_all(text, F.lit(pattern), 0)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": n_characters(SYMBOL_PATTERN),
        "n_capitals": n_characters(UPPERCASE_PATTERN),
        "n_digits": n_characters(DIGIT_PATTERN),
        "n_echoes": F.size(
            F.filter(words, lambda word, at: word == F.get(words, at - 1))
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
    }
    group = F.struct(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (
        docs.select(row_key("lang", "source"), group, null_to_empty("text"))
        .toDF("key", "group", "text")
        .withColumn("words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .select(
            "key", "group", *(n.cast("long").alias(name) for name, n in counts.items())
        )
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
    )


def sketch_signals(
    measured: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """A sketch for each ``group`` and ``signal``, of all documents that pass the base rules."""
    values = F.create_map(
        *(part for s in rules.signals for part in (F.lit(s.name), s.value))
    )
    passed = measured.filter("NOT base_failed")
    signals = passed.select("group", F.explode(values).alias("signal", "value"))
    return sketches.build_sketches(signals, ["group", "signal"], "value")


def fit_outlier_bounds(
    sketched: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """For each ``group``, the ``fences`` of its narrowest scope with enough documents.

    They are a map from each signal's name to the ``low`` and ``high`` value that it may take.
    """
    lang = F.col("group.lang")
    source = F.col("group.source")
    anything = F.lit(None).cast("string")
    narrowest_first = [(lang, source), (lang, anything), (anything, anything)]
    scopes = [
        F.struct(
            F.lit(breadth).alias("breadth"), first.alias("lang"), second.alias("source")
        )
        for breadth, (first, second) in enumerate(narrowest_first)
    ]
    scoped = sketched.withColumn("scope", F.explode(F.array(*scopes)))
    merged = sketches.merge(scoped, ["scope", "signal"])
    quartiles = sketches.estimate_quantiles(
        merged, ["scope", "signal"], {"lower": 0.25, "upper": 0.75}
    )

    def fence(signal: Signal) -> Column:
        lower, upper = F.col("lower"), F.col("upper")
        reach = rules.fence_spreads * F.greatest(
            upper - lower, F.lit(signal.min_spread)
        )
        low = lower - reach if signal.two_sided else F.lit(0.0)
        bounds = F.struct(low.alias("low"), (upper + reach).alias("high"))
        return F.when(F.col("signal") == signal.name, bounds)

    is_corpus = F.col("scope.breadth") == len(scopes) - 1
    entry = F.struct("signal", F.coalesce(*map(fence, rules.signals)))
    per_scope = (
        quartiles.filter((F.col("n") >= rules.min_group_size) | is_corpus)
        .groupBy("scope")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("fences"))
    )
    offered = scoped.select("group", "scope").distinct().join(per_scope, "scope")
    return offered.groupBy("group").agg(
        F.min_by("fences", "scope.breadth").alias("fences")
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, earlier: DataFrame | None
) -> DataFrame:
    measured = materialize(compute_text_metrics(docs, rules))
    sketched = sketch_signals(measured, rules)
    fences = fit_outlier_bounds(
        sketched if earlier is None else sketched.unionByName(earlier), rules
    )

    def if_outside(signal: Signal) -> Column:
        fence = F.col("fences")[signal.name]
        return F.when(~signal.value.between(fence["low"], fence["high"]), signal.name)

    return (
        salted_join(measured, materialize(fences), ["group"], "left")
        .withColumn(
            "failed_signals", F.array_compact(F.array(*map(if_outside, rules.signals)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_signals") == 0))
        .drop("fences")
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    def repeated_starts(ranked: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["hash"].isin(
                F.get(ranked, at - 1)["hash"], F.get(ranked, at + 1)["hash"]
            )

        return F.sort_array(F.filter(ranked, has_twin)["start"])

    def n_covered(starts: Column) -> Column:
        strides = F.transform(starts, lambda own, at: own - F.get(starts, at - 1))
        return F.aggregate(
            strides, F.lit(0), lambda n, stride: n + F.least(stride, F.lit(width))
        )

    def count(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("start"))
        )
        covered = bind_once(
            bind_once(F.sort_array(windows), repeated_starts), n_covered
        )
        # Most texts repeat no window, which a hash set shows without sorting.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            covered
        )

    return bind_once(window_hashes(words, width), count)
