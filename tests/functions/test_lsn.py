import pytest

from rowtide.functions.lsn import (
    format_lsn,
    hex_to_bytes,
    hex_text,
    increment_binary,
    try_parse_lsn,
    mask_has_bit,
    parse_lsn,
)
from tests.support import make_df, lsn, lsn_text

NUMBERS = [0, 9, 15, 127, 128, 255, 0xFFFF, 2**63 - 1, 2**64 - 1, 0xAF << 72, 2**80 - 2]
MALFORMED = [
    "",
    "0x",
    "0x01",
    "0X" + "0" * 20,
    "0x" + "g" * 20,
    "0" * 22,
    lsn_text(1) + "\n",
]


def test_hex_encoding_round_trips_and_preserves_sort_order():
    df = make_df([(lsn(number),) for number in reversed(NUMBERS)], "lsn binary")
    hex_df = df.select(hex_text("lsn").alias("text")).orderBy("text")
    actual = hex_df.select("text", hex_to_bytes("text")).collect()
    assert actual == [(f"0x{number:020x}", lsn(number)) for number in NUMBERS]


def test_increment_carries_across_all_bytes_and_is_null_on_overflow():
    df = make_df([(lsn(number),) for number in [*NUMBERS, 2**80 - 1]], "lsn binary")
    actual = [value for (value,) in df.select(increment_binary("lsn")).collect()]
    assert actual == [*[lsn(number + 1) for number in NUMBERS], None]


def test_try_parse_lsn_returns_null_for_malformed_text():
    inputs = ["0x" + "aB" * 10, None, *MALFORMED]
    actual = (
        make_df([(text,) for text in inputs], "text string")
        .select(try_parse_lsn("text"))
        .collect()
    )
    assert [value for (value,) in actual] == [b"\xab" * 10] + [None] * (len(inputs) - 1)


@pytest.mark.parametrize("text", MALFORMED)
def test_parse_lsn_rejects_malformed_text(text):
    with pytest.raises(ValueError, match="20 hex digits"):
        parse_lsn(text)


def test_format_lsn_returns_lowercase_hex():
    assert format_lsn(parse_lsn("0x" + "AB" * 10)) == "0x" + "ab" * 10


def test_mask_bits_are_indexed_from_last_byte():
    masks = [None, b"", b"\x01", b"\x80", b"\x01\x00", b"\x04\x80\x02", b"\xff" * 12]
    bits = range(20)
    df = make_df([(mask,) for mask in masks], "mask binary")
    actual = df.select(*[mask_has_bit("mask", bit) for bit in bits]).collect()
    mask_values = [int.from_bytes(mask or b"") for mask in masks]
    assert actual == [
        tuple(bool(value >> bit & 1) for bit in bits) for value in mask_values
    ]
