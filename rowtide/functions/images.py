"""Compare two row images stored in struct columns.

Comparisons are null-safe, and strings must match exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_differs(left: str, right: str, field: str) -> Column:
    """Return whether ``field`` differs between the ``left`` and ``right`` struct columns."""
    return ~F.equal_null(f"{left}.{field}", f"{right}.{field}")


def differing_field_names(left: str, right: str, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``fields`` that differ between two row images."""
    return F.concat_ws(
        ",", *[F.when(field_differs(left, right, field), field) for field in fields]
    )
