"""Column helpers for exact arithmetic, timestamps and string formatting.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert TIMESTAMP_NTZ values through
the session time zone, which shifts times in a daylight-saving gap. These helpers avoid that.
"""

from __future__ import annotations

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampNTZType


def typed_literal(value: object, data_type: DataType) -> Column:
    """Convert a collected value to a literal of its original Spark type.

    DATE and TIMESTAMP_NTZ values are passed as strings to avoid time zone or legacy calendar shifts.
    """
    if isinstance(value, date) and isinstance(data_type, DateType | TimestampNTZType):
        value = value.isoformat()
    return F.lit(value).cast(data_type)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the floating-point conversion of ``/``."""
    return F.call_function("div", dividend, F.lit(divisor))


def decimal_sum(column: str, scale: int) -> Column:
    """Sum a decimal column at precision 38, returning zero if there are no non-null values."""
    sum_type = DecimalType(38, scale)
    return F.coalesce(F.sum(F.col(column).cast(sum_type)), F.lit(0).cast(sum_type))


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ value to the hour."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value for reports, keeping decimal scale and six-digit TIMESTAMP_NTZ fractions."""
    text = value.cast("string")
    if not isinstance(data_type, TimestampNTZType):
        return text
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)
