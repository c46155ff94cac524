"""Helpers for log sequence numbers (LSNs) and update masks.

An LSN is ten bytes, too wide for any integer type, so it is stored as binary. Spark compares binary
values as unsigned bytes and pushes those comparisons down to Parquet and JDBC.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LSN_PATTERN = "0x[0-9a-fA-F]{20}"


def format_lsn(lsn: bytes) -> str:
    return f"0x{lsn.hex()}"


def parse_lsn(text: str) -> bytes:
    if not re.fullmatch(LSN_PATTERN, text):
        raise ValueError(f"an LSN is 0x and 20 hex digits, not {text!r}")
    return bytes.fromhex(text[2:])


def hex_text(value: Column | str) -> Column:
    """Encode bytes as a ``0x``-prefixed lowercase hex string, preserving sort order."""
    return F.concat(F.lit("0x"), F.lower(F.hex(value)))


def hex_to_bytes(text: Column | str) -> Column:
    """Decode a ``0x``-prefixed hex string to bytes; the inverse of :func:`hex_text`."""
    return F.unhex(F.substr(text, F.lit(3)))


def try_parse_lsn(text: Column | str) -> Column:
    """Parse an LSN string to binary, returning null if it is malformed."""
    return F.when(F.regexp_like(text, F.lit(rf"\A{LSN_PATTERN}\z")), hex_to_bytes(text))


def increment_binary(value: Column | str) -> Column:
    """Increment an unsigned big-endian number of any width, returning null on overflow.

    The carry resets trailing F hex digits to zero and increments the preceding digit.
    """
    digits = F.hex(value)
    prefix = F.rtrim(digits, F.lit("F"))
    new_digit = F.translate(
        F.right(prefix, F.lit(1)), "0123456789ABCDE", "123456789ABCDEF"
    )
    result = F.rpad(
        F.concat(F.left(prefix, F.length(prefix) - 1), new_digit), F.length(digits), "0"
    )
    return F.when(prefix != "", F.unhex(result))


def mask_has_bit(mask: Column | str, bit: int) -> Column:
    """Test ``bit`` (0 is least significant) in a big-endian mask; false if it is out of range."""
    byte = F.conv(F.hex(F.substring(mask, -(bit // 8 + 1), 1)), 16, 10).cast("int")
    return F.getbit(byte, F.lit(bit % 8)).eqNullSafe(1)
