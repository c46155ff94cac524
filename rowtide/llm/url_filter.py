"""Allow or block pages by URL, matching all rules in a single pass without a shuffle.

Spark parses and canonicalizes the URL; ``rowtide.llm.wildcards`` matches the rules.

Edge cases: a URL that is null or has no ``://`` has an empty host and path. Each row is classified
independently, regardless of its id. If matching rules tie on length, the block rule wins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.columns import null_to_empty
from rowtide.llm.sharing import share
from rowtide.llm.wildcards import WildcardAutomaton, escape

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlAction(StrEnum):
    ALLOW = "allow"
    BLOCK = "block"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs matching any of ``globs``. The longest ``name`` wins."""

    verdict: UrlAction
    name: str
    globs: tuple[str, ...]

    @classmethod
    def glob(cls, verdict: UrlAction, pattern: str) -> UrlRule:
        """Create a rule from a glob like ``*casino*/**`` that covers the URL after the scheme."""
        return cls(UrlAction(verdict), pattern, (pattern,))

    @classmethod
    def site(cls, verdict: UrlAction, host: str, path: str = "/") -> UrlRule:
        """Create a rule for paths starting with ``path`` on a host and all of its subdomains."""
        if not path.startswith("/"):
            raise ValueError(f"a rule's path starts with a slash, unlike {path!r}")
        prefix = escape(host + path)
        return cls(UrlAction(verdict), host + path, (f"{prefix}**", f"*.{prefix}**"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    overrides: Sequence[UrlRule] = (),
    default: UrlAction = UrlAction.ALLOW,
) -> DataFrame:
    """Assign each page a ``verdict`` from ``overrides``, then ``rules``, then ``default``.

    ``rules`` match the canonical URL, so alternative forms of a URL cannot bypass them.
    ``overrides`` match the lowercased host and the raw path.

    Returns ``page_id``, ``host``, ``path``, ``canonical_url``, the names of the longest matching
    ``override`` and ``rule`` (null if none matches), and ``verdict``.
    """
    authority, path, query = (
        F.regexp_extract(null_to_empty("url"), _URL_PARTS, n) for n in (1, 2, 3)
    )
    parsed_df = pages.select(
        "page_id",
        F.translate(authority, _UPPER_CASE, _UPPER_CASE.lower()).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    canonical_df = parsed_df.withColumn(
        "canonical_url", _canonicalize_url("host", "path", "query")
    ).drop("query")
    spark = pages.sparkSession
    matched_df = canonical_df.withColumns(
        {
            "override": longest_matching_rule(
                spark, F.concat("host", "path"), overrides
            ),
            "rule": longest_matching_rule(spark, F.col("canonical_url"), rules),
        }
    )
    return matched_df.select(
        *canonical_df.columns,
        F.col("override.name").alias("override"),
        F.col("rule.name").alias("rule"),
        F.coalesce("override.verdict", "rule.verdict", F.lit(str(default))).alias(
            "verdict"
        ),
    )


def longest_matching_rule(
    spark: SparkSession, url: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching a non-null ``url``."""
    ranked_rules = sorted(
        rules, key=lambda r: (-len(r.name), r.verdict != UrlAction.BLOCK, r.name)
    )
    automaton = WildcardAutomaton(
        [glob for rule in ranked_rules for glob in rule.globs]
    )
    outcomes = pa.array(
        [(rule.name, str(rule.verdict)) for rule in ranked_rules for _ in rule.globs],
        pa.struct({"name": pa.string(), "verdict": pa.string()}),
    )
    shared_matcher = share(spark, (automaton, outcomes))

    @F.arrow_udf("struct<name: string, verdict: string>")
    def match_urls(urls: pa.Array) -> pa.Array:
        local_automaton, local_outcomes = shared_matcher.value
        match_indices = local_automaton.first_match(urls.to_pylist())
        return local_outcomes.take(pa.array(match_indices, mask=match_indices < 0))

    return match_urls(url)


def _canonicalize_url(host: str, path: str, query: str) -> Column:
    """Build a lowercase, percent-decoded URL from the host, path and query columns.

    Strips the user info, port and trailing dot from the host. Drops empty path segments and
    resolves dot segments.
    """

    def decode_lowercase(part: Column | str) -> Column:
        return F.lower(
            F.nvl(F.try_url_decode(F.replace(part, F.lit("+"), F.lit("%2B"))), part)
        )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    hostname = F.regexp_replace(
        decode_lowercase(F.substring_index(host, "@", -1)), r"\.?(:\d*)?\z", ""
    )
    segments = F.filter(
        F.split(decode_lowercase(path), "/"), lambda segment: ~segment.isin("", ".")
    )
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), resolve_segment
    )
    path_segments = F.when(
        decode_lowercase(path).contains(".."), resolved_segments
    ).otherwise(segments)
    trailing_slash = F.when(decode_lowercase(path).rlike(r"(\A|/)\.{0,2}\z"), F.lit(""))
    return F.concat(
        F.concat_ws("/", hostname, path_segments, trailing_slash),
        decode_lowercase(query),
    )
