"""Normalize text to a template by replacing numbers, names and units with placeholders.

Text is lowercased and punctuation is removed. Slot detection depends only on the token and the
preceding word, so a passage produces the same template regardless of its position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.llm.names import GIVEN_NAMES, flatten_given_names

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion dozen"
).split()
# Units of length, mass, volume, time and currency that also take a plural "s".
_COUNTED_UNITS = (
    "millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile gram "
    "kilogram ounce pound lb ton milliliter liter litre cup pint quart gallon second minute hour "
    "day week month year cent dollar euro peso rupee degree"
).split()
UNITS = [
    *"mm cm km ft inch inches foot feet mg kg oz ml mph kph yen usd eur percent".split(),
    *(unit + suffix for unit in _COUNTED_UNITS for suffix in ("", "s")),
]

# Up to three capitalized words after a lowercase word. Matches get wrapped in _NAME_DELIMITER.
_PROPER_NAME = r"\p{Lu}(?<=[\p{Ll},] .)(?<=(?<!\p{L})\p{Ll}{1,30},? .)\p{Ll}+(?: \p{Lu}\p{Ll}+){0,2}"
_NAME_DELIMITER = "\x01"
# Chinese and Japanese don't separate words with spaces, so each character is a token.
_CJK_RANGE = r"\x{3040}-\x{9fff}"
_TOKEN = (
    rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGE}]]++|\d++(?:[.,]\d++){{0,8}}"
    rf"|{_NAME_DELIMITER}[\p{{L}}\p{{M}} ]++{_NAME_DELIMITER}|[{_CJK_RANGE}]"
)
_NAMES = [name.lower() for name in flatten_given_names(GIVEN_NAMES)]
# Relies on the sort order delimiter < digits < letters. Most tokens need only two checks.
_SLOT_TYPE = f"""
CASE WHEN token < 'A' THEN if(token < '0', '{NAME}', '{NUMBER}')
     WHEN token NOT IN {(*UNITS, *NUMBER_WORDS, *_NAMES)} THEN NULL
     WHEN token IN {tuple(UNITS)} THEN '{UNIT}'
     WHEN token IN {tuple(NUMBER_WORDS)} THEN '{NUMBER}'
     ELSE '{NAME}' END"""


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens: words, numbers and proper names."""
    sanitized = F.replace(text, F.lit(_NAME_DELIMITER), F.lit(" "))
    delimited = F.regexp_replace(
        sanitized, _PROPER_NAME, f"{_NAME_DELIMITER}$0{_NAME_DELIMITER}"
    )
    return F.regexp_extract_all(F.lower(delimited), F.lit(_TOKEN), 0)


def slot_types(tokens_col: str) -> Column:
    """Return the slot type of each token, or null for literal template words."""
    return F.expr(f"transform({tokens_col}, token -> {_SLOT_TYPE})")


def to_template(tokens_col: str) -> Column:
    """Return the tokens with each slot value replaced by its type placeholder."""
    return F.expr(f"transform({tokens_col}, token -> coalesce({_SLOT_TYPE}, token))")


def slot_value(token: Column) -> Column:
    return F.btrim(token, F.lit(_NAME_DELIMITER))
