"""Run the initial load of a keyed target table, which the streaming applications then update.

    python -m rowtide.apps.load warehouse=/data/crm table=customer keys=c_custkey \\
        path=/data/extracts/customer.parquet

Arguments are ``key=value`` options. Rows are read from the Parquet files at ``path``, or from
``dbtable`` in the database at ``url``, with all Spark JDBC options supported. ``bucketBy`` is the
key column used to bucket the table into ``buckets`` directories. ``offset`` is the log position
at which the snapshot was extracted; a new stream resumes from there.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rowtide.apps.common import application_session
from rowtide.operators.validation import require_unique_keys
from rowtide.options import Options, parse_arguments
from rowtide.sources import JdbcDatabase
from rowtide.sources.configured import connection_options
from rowtide.tables import Buckets, KeyedTable, Warehouse

DEFAULTS = Options({"appName": "load", "buckets": "32"})


def load_table(spark: SparkSession, argv: Sequence[str]) -> KeyedTable:
    """Validate the source keys and load the rows, replacing any existing table of the same name."""
    options = DEFAULTS | parse_arguments(argv)
    if options.get("url"):
        df = JdbcDatabase(spark, connection_options(options)).table(
            options.require("dbtable")
        )
    else:
        df = spark.read.parquet(options.require("path"))
    key_columns = options.names("keys")
    bucket_column = options.get("bucketBy")
    require_unique_keys(df, key_columns)
    table = Warehouse(spark, options.require("warehouse")).keyed_table(
        options.require("table")
    )
    return table.create(
        df,
        key_columns,
        buckets=(
            Buckets(bucket_column, int(options["buckets"])) if bucket_column else None
        ),
        offset=options.get("offset") or None,
    )


def main(argv: Sequence[str]) -> None:
    load_table(application_session(DEFAULTS | parse_arguments(argv)), argv)


if __name__ == "__main__":
    main(sys.argv[1:])
