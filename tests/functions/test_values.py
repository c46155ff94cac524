from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from rowtide.functions.values import (
    format_value,
    ascii_upper,
    decimal_sum,
    truncate_to_hour,
    micros_between,
    integer_divide,
    typed_literal,
)
from tests.support import make_df

# This time falls in the DST gap of the session time zone.
SKIPPED_TIME = datetime(2025, 3, 9, 2, 30, 0, 1)


def time_literal(value: datetime):
    return typed_literal(value, TimestampNTZType())


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


def test_ntz_timestamps_ignore_daylight_saving(spark):
    before = time_literal(datetime(2025, 3, 9, 1))
    after = time_literal(datetime(2025, 3, 9, 4))
    assert evaluate(spark, time_literal(SKIPPED_TIME)) == SKIPPED_TIME
    assert evaluate(spark, truncate_to_hour(time_literal(SKIPPED_TIME))) == datetime(
        2025, 3, 9, 2
    )
    assert evaluate(spark, micros_between(before, after)) == 3 * 3600 * 10**6
    assert (
        evaluate(spark, micros_between(time_literal(SKIPPED_TIME), before))
        == -5400_000_001
    )


def test_integer_divide_is_exact_beyond_double_precision(spark):
    assert evaluate(spark, integer_divide(F.lit(2**62 + 3), 2)) == 2**61 + 1


def test_decimal_sum_avoids_overflow_and_defaults_to_zero():
    max_val = Decimal("99999999999999.9999")
    df = make_df([(1, max_val), (1, max_val), (2, None)], "k int, amount decimal(18,4)")
    assert dict(df.groupBy("k").agg(decimal_sum("amount", 4)).collect()) == {
        1: 2 * max_val,
        2: 0,
    }


def test_only_ascii_letters_are_upper_cased(spark):
    assert evaluate(spark, ascii_upper(F.lit("straße é-z"))) == "STRAßE é-Z"


@pytest.mark.parametrize(
    ("value", "data_type", "text"),
    [
        (Decimal("-0.0001"), "decimal(18,4)", "-0.0001"),
        (Decimal(0), "decimal(18,4)", "0.0000"),
        (date(2025, 3, 1), "date", "2025-03-01"),
        (datetime(2025, 3, 1), "timestamp_ntz", "2025-03-01 00:00:00.000000"),
        (
            datetime(2025, 3, 1, 0, 0, 0, 3000),
            "timestamp_ntz",
            "2025-03-01 00:00:00.003000",
        ),
        (SKIPPED_TIME, "timestamp_ntz", "2025-03-09 02:30:00.000001"),
        (None, "timestamp_ntz", None),
    ],
)
def test_formats_values_as_strings(value, data_type, text):
    df = make_df([(value,)], f"value {data_type}")
    assert (
        df.select(format_value(F.col("value"), df.schema[0].dataType)).first()[0]
        == text
    )
