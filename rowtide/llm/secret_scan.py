"""Detect credentials in text using regex patterns and entropy, without a shuffle.

Spark matches the patterns, extracts long runs of characters used in keys, and filters out
allow-listed runs. Only the remaining candidates are sent to Python, where a window slides over each
run of a character class. A run is flagged if any window's Shannon entropy reaches the class
threshold, so padding or a low-entropy prefix can't dilute the random part.

Edge cases: null or empty text has no findings. Each row is scanned independently, regardless of id.
Findings of different kinds may overlap, and those with the same start follow pattern order.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.columns import find_matches, null_to_empty

ENTROPY = "entropy"
# Covers standard and URL-safe Base64. Every character class is a subset of this set.
KEY_CHARACTERS = r"\w+/-"


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule that reports matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet and the entropy threshold, in bits, that most random windows reach.

    ``mix`` is a regex that must match at the start of a run, to exclude long words and numbers.
    """

    characters: str
    mix: str
    window: int
    threshold: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretPattern("hex", "[0-9a-f]{24,}", min_length=24),
)

CLASSES = (
    CharacterClass(
        KEY_CHARACTERS, r"(?=.*[a-z])(?=.*[A-Z\d])", window=20, threshold=3.8
    ),
    CharacterClass("A-Z0-9", r"(?=.*[G-Z])(?=.*\d)", window=20, threshold=3.5),
    CharacterClass("0-9A-Fa-f", r"(?=.*\D)(?=.*\d)", window=24, threshold=3.1),
)

_PLAIN_WORD = r"(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z]))++\d{0,4}+|[A-Za-z]?\d*+)"
ALLOWED_VALUES = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme|redacted|dummy",
    r"(?i)abcdefgh|01234567|12345678|qwertyui",
    r"^sha(1|256|384|512)-",
    # Identifiers, paths and slugs: camelCase words, or delimiter-separated words and numbers.
    r"^(?:[A-Z]?[a-z]{2,}+)++\d*+$",
    rf"^(?:{_PLAIN_WORD}[+/_-]){{2,}}+{_PLAIN_WORD}$",
)
ALLOWED_CONTEXTS = (
    r"(?i)\b(commit|checksum|digest|etag|md5|sha-?\d+)\W{1,4}$",
    ";base64,$",
)


@dataclass(frozen=True)
class SecretRules:
    """Detection rules, with allow-lists of Java regexes for a candidate and its preceding text.

    The allow-lists only suppress entropy findings; ``patterns`` findings are always reported.
    """

    patterns: tuple[SecretPattern, ...] = PATTERNS
    classes: tuple[CharacterClass, ...] = CLASSES
    allowed_values: tuple[str, ...] = ALLOWED_VALUES
    allowed_contexts: tuple[str, ...] = ALLOWED_CONTEXTS


def scan_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by position in the text.

    A finding has a ``kind`` (the pattern's kind or ``entropy``), a ``start`` and an ``end``
    (zero-based code point offsets, end exclusive). The secret values are not returned.
    """
    text = F.col("text")
    candidates = F.col("candidates")

    def make_finding(start: Column, end: Column, rank: int, kind: str) -> Column:
        fields = {"start": start, "rank": F.lit(rank), "end": end, "kind": F.lit(kind)}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def build_pattern_findings(rank: int, rule: SecretPattern) -> Column:
        def meets_min_length(match: Column) -> Column:
            value = F.regexp_extract(match["value"], rule.pattern, rule.group)
            return F.length(value) >= rule.min_length

        matches = F.filter(find_matches(text, F.lit(rule.pattern)), meets_min_length)
        return F.transform(
            matches, lambda m: make_finding(m["start"], m["end"], rank, rule.kind)
        )

    def build_entropy_findings(candidate: Column, spans: Column) -> Column:
        base = candidate["start"]
        rank = len(rules.patterns)
        return F.transform(
            spans, lambda s: make_finding(base + s[0], base + s[1], rank, ENTROPY)
        )

    pattern_findings = F.flatten(
        F.array(
            *(build_pattern_findings(*ranked) for ranked in enumerate(rules.patterns))
        )
    )
    all_findings = F.concat(
        "matched",
        F.flatten(F.zip_with(candidates, "random_runs", build_entropy_findings)),
    )
    findings = F.transform(
        F.sort_array(all_findings), lambda finding: finding.dropFields("rank")
    )
    return (
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .select(
            "doc_id",
            pattern_findings.alias("matched"),
            _find_candidates(text, rules).alias("candidates"),
        )
        .withColumn(
            "random_runs", _find_high_entropy_spans(candidates["value"], rules.classes)
        )
        .select("doc_id", findings.alias("findings"))
    )


def max_window_entropy(data: bytes, window: int) -> float:
    """Return the maximum Shannon entropy over all sliding windows of ``window`` bytes.

    ``data`` must hold at least one full window. A window's entropy is
    log2(w) - sum(c * log2(c)) / w over its byte counts c. Each step changes only two counts, so the
    sum is updated in constant time.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = [higher - lower for lower, higher in zip(terms, terms[1:])]
    counts = [0] * 256
    total = 0.0
    min_total = math.inf
    for i, incoming in enumerate(data):
        total += deltas[counts[incoming]]
        counts[incoming] += 1
        if i + 1 >= window:
            min_total = min(min_total, total)
            outgoing = data[i + 1 - window]
            counts[outgoing] -= 1
            total -= deltas[counts[outgoing]]
    return math.log2(window) - min_total / window


def _find_candidates(text: Column, rules: SecretRules) -> Column:
    def matches_any(value: Column, patterns: Sequence[str]) -> Column:
        return value.rlike("|".join(f"(?:{pattern})" for pattern in patterns) or "(?!)")

    def is_not_allowlisted(match: Column) -> Column:
        is_allowed_value = matches_any(match["value"], rules.allowed_values)
        return ~(
            is_allowed_value | matches_any(match["before"], rules.allowed_contexts)
        )

    candidate_pattern = (
        f"[{KEY_CHARACTERS}]{{{min(charset.window for charset in rules.classes)},}}"
    )
    return F.filter(find_matches(text, F.lit(candidate_pattern)), is_not_allowlisted)


def _find_high_entropy_spans(
    candidates: Column, classes: Sequence[CharacterClass]
) -> Column:
    """Return each candidate's high-entropy [start, end] spans, skipping any already covered."""
    patterns = [
        re.compile(f"[{charset.characters}]{{{charset.window},}}")
        for charset in classes
    ]

    def find_spans(candidate: str) -> list[tuple[int, int]]:
        spans = []
        uncovered = bytearray(b"\1" * len(candidate))
        for charset, pattern in zip(classes, patterns):
            for match in pattern.finditer(candidate):
                is_eligible = any(uncovered[match.start() : match.end()]) and re.match(
                    charset.mix, match[0]
                )
                if (
                    is_eligible
                    and max_window_entropy(match[0].encode(), charset.window)
                    >= charset.threshold
                ):
                    spans.append(match.span())
                    uncovered[match.start() : match.end()] = bytes(len(match[0]))
        return spans

    @F.arrow_udf("array<array<array<int>>>")
    def find_spans_udf(rows: pa.Array) -> pa.Array:
        spans = [
            list(map(find_spans, row_candidates)) for row_candidates in rows.to_pylist()
        ]
        return pa.array(spans, pa.list_(pa.list_(pa.list_(pa.int32()))))

    return find_spans_udf(candidates)
