"""Detect PII in text and split each mention into the parts to replace and to preserve."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.columns import bind_once, find_matches, null_to_empty, row_key
from rowtide.llm.names import TITLES, GivenNames, flatten_given_names


@dataclass(frozen=True)
class EntityKind:
    """An entity type, with regexes for a full mention and its preserved ``head`` and ``tail``."""

    name: str
    pattern: str
    head: str = ""
    tail: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
)
_INTERNATIONAL_PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
_NAME_WORD = r"\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_LEFT_BOUNDARY = r"(?<![\p{L}\p{N}])"
_RIGHT_BOUNDARY = r"(?![\p{L}\p{N}])"
_NEVER_MATCH = "(?!)"

EMAIL = EntityKind(
    "email",
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    tail=r"\.\p{L}+",
)
IP_ADDRESS = EntityKind("ip_address", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)")
# The first digit identifies the card network, and the last is the check digit.
CARD = EntityKind(
    "card",
    r"(?<!\d[.,])(?:\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    head=r"\d",
    tail=r"\d",
)
SOCIAL_SECURITY = EntityKind("social_security", r"\d{3}-\d\d-\d{4}")
PHONE = EntityKind(
    "phone",
    f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}",
    head=r"\+\d{1,3}[ .-]|\+[17]|\+\d\d|1[ .-]|",
)
# These suffixes indicate gender in Slavic, Greek and Icelandic surnames.
SURNAME = EntityKind(
    "surname",
    _NAME_WORD,
    tail="ова|ева|ина|ская|ов|ев|ин|ский|ος|ης|ας|ου|ová|ova|eva|ska|ov|ev|ski|dóttir|son|",
)
GIVEN_NAME = EntityKind("given_name", _NAME_WORD)

NUMERIC_KINDS = (CARD, SOCIAL_SECURITY, PHONE)


def is_kind(*kinds: EntityKind) -> Column:
    return F.col("kind").isin([kind.name for kind in kinds])


def find_mentions(docs: DataFrame, given_names: GivenNames) -> DataFrame:
    """Return each mention's ``row_key``, ``start``, ``end``, ``kind`` and text in three parts.

    ``body`` is the identifying part; ``head`` and ``tail`` are not (for example, a country code).
    A name is detected when it follows a title or starts with a known given name. Every occurrence
    of its words in the same document then counts as a mention.
    """
    text = F.col("text")
    known_names = flatten_given_names(given_names)
    matches = bind_once(
        _build_mention_pattern(text, known_names),
        lambda pattern: find_matches(text, pattern),
    )
    texts = docs.select(row_key().alias("row_key"), null_to_empty("text").alias("text"))

    def try_parse(kind: EntityKind) -> Column:
        value = F.col("value")
        parts_pattern = f"^({kind.head})(..+?)({kind.tail})$"
        is_match = (
            value.isin(known_names)
            if kind is GIVEN_NAME
            else value.rlike(f"^(?:{kind.pattern})$")
        )
        groups = enumerate(["head", "body", "tail"], 1)
        parts = (
            F.regexp_extract(value, parts_pattern, idx).alias(name)
            for idx, name in groups
        )
        return F.when(is_match, F.struct(F.lit(kind.name).alias("kind"), *parts))

    parsed = F.coalesce(
        *map(try_parse, (EMAIL, IP_ADDRESS, *NUMERIC_KINDS, GIVEN_NAME, SURNAME))
    )
    mentions = texts.select("row_key", F.inline(matches)).withColumn("parsed", parsed)
    return mentions.select("row_key", "start", "end", "parsed.*")


def _build_mention_pattern(text: Column, known_names: list[str]) -> Column:
    """Build a per-document regex for all mentions, with the detected name words as literals."""
    given_name = "|".join(map(re.escape, known_names))
    title = "|".join(TITLES)
    name_prefix = rf"(?:(?:{title})\.? |(?:{given_name}) (?:\p{{Lu}}\. )?){{1,4}}"
    titled_name = rf"(?:(?:{title})\.? ){{1,2}}{_NAME_WORD} "
    full_name = rf"(?=\p{{Lu}}){_LEFT_BOUNDARY}(?:{titled_name}|{name_prefix}){_NAME_WORD}{_RIGHT_BOUNDARY}"
    names = F.concat_ws(" ", F.regexp_extract_all(text, F.lit(full_name), 0))
    words = F.array_except(
        F.regexp_extract_all(names, F.lit(_NAME_WORD), 0), F.lit(TITLES)
    )

    numeric_pattern = "|".join(kind.pattern for kind in (IP_ADDRESS, *NUMERIC_KINDS))
    static_pattern = (
        rf"{_LEFT_BOUNDARY}(?:{EMAIL.pattern}|(?=[\d+(])(?:{numeric_pattern})"
    )
    # Sort descending so that a compound name is tried before its prefix.
    alternation = F.concat_ws("|", F.sort_array(words, asc=False), F.lit(_NEVER_MATCH))
    return F.concat(
        F.lit(rf"{static_pattern}|(?=\p{{Lu}})(?:"),
        alternation,
        F.lit(f")){_RIGHT_BOUNDARY}"),
    )
