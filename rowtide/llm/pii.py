"""Replace personal data with surrogates that read like the real thing. Built-in functions only.

A surrogate follows from a secret key and the entity, so all mentions of an entity get the same one
throughout the corpus, each in its own punctuation and case. Digits replace digits, and letters are
replaced by vowels or consonants of their script. Given names keep their gender and script, surnames
their gendered endings, and card numbers the validity of their check digit.

A surrogate that equals an entity of the corpus, or another entity's surrogate, is drawn again, so
different entities stay different. Given names are swapped among themselves, one to one. The tables
that this writes on its way hold keyed digests and shapes, never the values.

Odd rows: a null or empty text stays as it is and has no entities. Every row is rewritten by itself,
also if its id is null or repeated. Of overlapping mentions the leftmost counts.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.columns import bind_once, replace_spans, row_key
from rowtide.llm.names import GIVEN_NAMES, GivenNames
from rowtide.llm.pii_mentions import (
    CARD,
    GIVEN_NAME,
    IP_ADDRESS,
    NUMERIC_KINDS,
    find_mentions,
    is_kind,
)
from rowtide.operators.frames import union_by_name
from rowtide.operators.skew import salted_join, top_row_per_key
from rowtide.scratch import materialize

# A format can run out of free values. After so many draws, each further one is two places longer.
MAX_FORMAT_PRESERVING_ATTEMPTS = 5

# Classes of characters, each with the alphabet that replaces it. A character is in the first that
# fits, and a shape shows it as the first letter of that alphabet.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[аеёиоуыэюяіїє]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αεηιουωάέήίόύώ]": "αειου",
    r"\p{IsGreek}": "βγδκλμνπρτ",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周明华文林",
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    r"\p{L}": "bdfghklmnprstv",
}


def pseudonymize(
    docs: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Each row's ``doc_id``, its rewritten ``text``, and its ``entities``.

    An entity has its ``start`` and ``end`` in the original text, in code points, its ``kind`` and
    its ``replacement``. The key shows in query plans, so guard the event log like the key itself.
    """
    if not key:
        raise ValueError(
            "without a key, anyone can tell which value a surrogate stands for"
        )
    mentions = materialize(
        _hash_mentions(find_mentions(docs, given_names), key, given_names)
    )
    entities = (
        mentions.filter(~is_kind(GIVEN_NAME))
        .select("entity", "kind", "shape")
        .distinct()
    )
    drawn = salted_join(
        mentions,
        _assign_unique_surrogates(materialize(entities), key),
        ["entity"],
        "left",
    )
    entity = F.struct("start", "end", "kind", _format_surrogate().alias("replacement"))
    per_row = drawn.groupBy("row_key").agg(
        F.sort_array(F.collect_set(entity)).alias("entities")
    )

    rows = docs.select(row_key().alias("row_key"), F.col("text").cast("string"))
    # The replacements grow with the corpus, so they are never broadcast.
    return rows.join(materialize(per_row).hint("merge"), "row_key", "left").select(
        "row_key.doc_id",
        replace_spans(F.col("text"), F.col("entities")).alias("text"),
        F.nvl("entities", F.array()).alias("entities"),
    )


def hmac_sha256(key: str, message: Column) -> Column:
    """HMAC-SHA256 of a text, under the SHA-256 of ``key``."""
    padded = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(F.concat(F.lit(bytes(b ^ pad for b in padded)), digest), 256)
        )
    return digest


def _entity_digest(key: str, value: Column) -> Column:
    return hmac_sha256(key, F.concat_ws(":", "kind", value))


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _hash_mentions(mentions: DataFrame, key: str, given_names: GivenNames) -> DataFrame:
    """Swap each mention's body for a digest, the ``entity``, and for what is harmless about it.

    ``shape`` holds the entity's classes of characters and ``layout`` this mention's way to write
    them. A given name has its surrogate at once.
    """
    body = F.col("body")
    is_number = is_kind(*NUMERIC_KINDS)

    def mark(character: Column) -> Column:
        marks = (
            F.when(character.rlike(members), own[0])
            for members, own in ALPHABETS.items()
        )
        return F.coalesce(*marks, character)

    value = F.when(is_number, F.regexp_replace(body, r"\D", "")).otherwise(
        F.lower(body)
    )
    cases = F.regexp_replace(F.regexp_replace(body, r"\P{Lu}", "x"), r"\p{Lu}", "X")
    swaps = _build_name_substitutions(key, given_names)
    other_name = F.map_from_arrays(F.lit(list(swaps)), F.lit(list(swaps.values())))[
        body
    ]
    # What is kept of a check digit is how far it is off, which is 0 for a real card.
    miss = _luhn_checksum(F.concat("head", body, "tail")).cast("string")
    return mentions.select(
        "row_key",
        "start",
        "end",
        "kind",
        "head",
        F.when(is_kind(CARD), miss).otherwise(F.col("tail")).alias("tail"),
        _entity_digest(key, value).alias("entity"),
        F.concat_ws("", F.transform(_split_characters(value), mark)).alias("shape"),
        F.when(is_number, F.regexp_replace(body, r"\d", "0"))
        .otherwise(cases)
        .alias("layout"),
        F.when(is_kind(GIVEN_NAME), other_name).alias("other_name"),
    )


def _build_name_substitutions(key: str, given_names: GivenNames) -> dict[str, str]:
    """Each name's successor in a keyed circular order of the names of its script and gender."""
    swaps = {}
    for names in given_names.values():
        circle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        swaps |= zip(circle, circle[1:] + circle[:1])
    return swaps


def _assign_unique_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """For each ``entity`` a ``surrogate`` that is no entity's value and no other's surrogate."""
    waiting = entities
    taken = [entities.select(F.col("entity").alias("claim"))]
    settled = []
    for draw in count():
        proposed = waiting.withColumn("surrogate", _generate_surrogate(key, draw))
        claims = proposed.withColumn("claim", _entity_digest(key, F.col("surrogate")))
        free = claims.join(union_by_name(taken), "claim", "left_anti")
        granted = materialize(top_row_per_key(free, ["claim"], [F.col("entity")]))
        settled.append(granted.select("entity", "surrogate"))
        taken.append(granted.select("claim"))
        waiting = materialize(waiting.join(granted, "entity", "left_anti"))
        if waiting.isEmpty():
            return union_by_name(settled)


def _generate_surrogate(key: str, draw: int) -> Column:
    """The entity's surrogate at this draw, in lower case and, for a number, as bare digits."""
    n_extra = 2 * max(draw + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS, 0)
    marks = [alphabet[0] for alphabet in ALPHABETS.values()]
    alphabets = F.map_from_arrays(F.lit(marks), F.lit(list(ALPHABETS.values())))

    def character(seed: Column, mark: Column, place: Column) -> Column:
        alphabet = F.nvl(alphabets[mark], mark)
        return F.substring(
            alphabet, F.pmod(F.hash(seed, place), F.length(alphabet)) + 1, 1
        )

    def octet(seed: Column, digits: Column, place: Column) -> Column:
        least, beyond = (
            F.lit([0, 10, 100, 256])[F.length(digits) - back] for back in (1, 0)
        )
        return (least + F.pmod(F.hash(seed, place), beyond - least)).cast("string")

    def from_seed(seed: Column) -> Column:
        if n_extra:
            # The range of IPv6 that is set aside for examples has room for everyone.
            groups = (
                F.lower(F.hex(F.substring(seed, at, 2))) for at in range(1, 12, 2)
            )
            address = F.concat_ws(":", F.lit("2001:db8"), *groups)
        else:
            address = F.concat_ws(
                ".", F.transform(F.split("shape", r"\."), partial(octet, seed))
            )
        shape = F.concat("shape", F.repeat(F.substring("shape", -1, 1), n_extra))
        spelled = F.concat_ws(
            "", F.transform(_split_characters(shape), partial(character, seed))
        )
        return F.when(is_kind(IP_ADDRESS), address).otherwise(spelled)

    return bind_once(
        hmac_sha256(key, F.concat(F.hex("entity"), F.lit(f":{draw}"))), from_seed
    )


def _format_surrogate() -> Column:
    """The surrogate as this mention would have written it."""

    def in_case(case: Column, letter: Column) -> Column:
        return F.when(case == "X", F.upper(letter)).otherwise(letter)

    characters = _split_characters(F.col("surrogate"))
    digits = F.zip_with(
        F.split("layout", "0"), characters, lambda gap, n: F.concat_ws("", gap, n)
    )
    letters = F.zip_with(_split_characters(F.col("layout")), characters, in_case)
    front = F.concat_ws(
        "", "head", F.when(is_kind(*NUMERIC_KINDS), digits).otherwise(letters)
    )
    check_digit = F.pmod(
        F.col("tail").try_cast("int") - _luhn_checksum(F.concat(front, F.lit("0"))), 10
    )
    tail = F.when(is_kind(CARD), check_digit.cast("string")).otherwise(F.col("tail"))
    return F.coalesce("other_name", F.concat(front, tail))


def _luhn_checksum(number: Column) -> Column:
    """The last digit of the Luhn sum, in which every second digit from the right is doubled."""

    def weighted(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (1 + place % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    digits = F.reverse(F.regexp_extract_all(number, F.lit(r"\d"), 0))
    return (
        F.aggregate(F.transform(digits, weighted), F.lit(0), lambda total, n: total + n)
        % 10
    )
