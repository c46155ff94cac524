"""Fan out one change stream to a customer table and its person and address tables.

    python -m rowtide.apps.fan_out warehouse=/data/crm url=jdbc:... tables=cdc.dbo_customer_CT

Arguments are ``key=value`` options. The three target tables must exist in the warehouse, and each
receives the columns in its own schema. Each batch applies upserts before deletes, unless
overridden by the ``applyMode`` option.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rowtide.apps.common import COMMON_DEFAULTS, application_session, run_streams
from rowtide.options import Options, parse_arguments

DEFAULTS = COMMON_DEFAULTS | {
    "appName": "fan_out",
    "tables": "customer_changes",
    "pollInterval": "30",
    "applyMode": "upserts_first",
}

# Change tables are named <name>_changes, or dbo_<name>_CT under the database's native CDC.
_CHANGE_TABLE_NAME = re.compile(r"(?:.*\.)?(?:dbo_)?(.+?)(?:_ct|_changes)?")


def get_target_table_names(source_table: str) -> list[str]:
    """Return the base, person and address target table names for a change table."""
    base_name = _CHANGE_TABLE_NAME.fullmatch(source_table.lower())[1]
    return [base_name, f"{base_name}_person", f"{base_name}_addr"]


def parse_options_with_defaults(argv: Sequence[str]) -> Options:
    return DEFAULTS | parse_arguments(argv)


def fan_out(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run one stream per source table in the comma-separated ``tables`` option."""
    options = parse_options_with_defaults(argv)
    targets = {
        source: get_target_table_names(source) for source in options.names("tables")
    }
    run_streams(spark, options, targets)


def main(argv: Sequence[str]) -> None:
    fan_out(application_session(parse_options_with_defaults(argv)), argv)


if __name__ == "__main__":
    main(sys.argv[1:])
