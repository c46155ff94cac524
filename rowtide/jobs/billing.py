"""Tables, keys, validation rules and reference offsets shared by the billing jobs."""

from __future__ import annotations

import logging
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.functions.lsn import parse_lsn
from rowtide.layout import ChangeLayout
from rowtide.operators.changes import ApplyMode
from rowtide.operators.validation import TargetRules
from rowtide.plans.transactions import transaction_sizes
from rowtide.sources import (
    BatchRule,
    EqualShares,
    FixedEnds,
    RowBudget,
    SourceSpec,
    TableSource,
    parquet_table,
)
from rowtide.sources.source import Loader
from rowtide.streaming import ReplicaSink
from rowtide.streaming.landed import read_landed_changes
from rowtide.tables import Buckets, KeyedTable, OffsetTable, Warehouse

logger = logging.getLogger(__name__)

ADJUSTMENTS = ChangeLayout(keys=("client_id", "bill_ent_id", "adj_id"))
CUSTOMERS = ChangeLayout(keys=("c_custkey",))
CHANGE_TABLES = {"adjustment_changes": ADJUSTMENTS, "customer_changes": CUSTOMERS}

ADJUSTMENT_BUCKETS = Buckets("bill_ent_id", 32)

# Column constraints for the adjustment target table.
ADJUSTMENT_RULES = TargetRules(
    columns=(
        "bill_ent_id",
        "adj_id",
        "ver",
        "client_id",
        "adj_typ_ref_id",
        "is_cr_adj",
        "bill_ent_schd_id",
        "adj_amt",
        "descr",
        "post_dt",
        "orig_rcpt_id",
        "nsf_rsn_ref_id",
        "whld_typ_ref_id",
        "src_typ_ref_id",
        "bill_src_id",
        "vld_frm_dt",
        "vld_to_dt",
        "src_sys_ref_id",
        "src_sys_rec_id",
    ),
    required=(
        "ver",
        "adj_typ_ref_id",
        "bill_ent_schd_id",
        "adj_amt",
        "vld_frm_dt",
        "src_sys_ref_id",
    ),
    max_lengths={"descr": 50, "src_sys_ref_id": 10, "src_sys_rec_id": 150},
)

BILLING_APP = "billing_replica"
CRM_APP = "crm_replica"

# The log was polled at these two offsets; adjustment_source was extracted at the second.
FIRST_POLL_OFFSET = "0x00010000000000000000"
EXTRACT_OFFSET = "0x00010100000000000000"
THREE_POLL_BATCH_RULE = FixedEnds(
    (parse_lsn(FIRST_POLL_OFFSET), parse_lsn(EXTRACT_OFFSET))
)

# Jobs that replay the full log use at least three batches of up to 200 million rows each,
# unless a row budget is specified.
CATCH_UP_BATCH_RULE = EqualShares(3)


class BillingContext:
    """Provides a job's input tables (``<data_dir>/<name>.parquet``) and output warehouse.

    Input files are read-only. Without ``out_dir``, the warehouse uses a new shared directory.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._out_dir = out_dir

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self._out_dir)

    def table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self._path(name))

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def transaction_sizes(self) -> dict[str, DataFrame]:
        """Return the transaction sizes for each change table."""
        return {
            name: transaction_sizes(self.table(name), layout.lsn)
            for name, layout in CHANGE_TABLES.items()
        }

    def growing_table(self, name: str) -> Loader:
        return parquet_table(self._spark, self._path(name))

    def source(
        self, name: str, spec: SourceSpec, *, commit_times: bool = False
    ) -> TableSource:
        lsn_times = self.growing_table("lsn_times") if commit_times else None
        # The files are unsorted, so without staging every small row-budget batch scans them all.
        use_staging = isinstance(spec.batch_rule, RowBudget)
        return TableSource(
            name, spec, self.growing_table(name), lsn_times, stage_backlog=use_staging
        )

    def changes(
        self, name: str, rule: BatchRule, *, commit_times: bool = False
    ) -> TableSource:
        """Create a source for a change table."""
        return self.source(name, SourceSpec(batch_rule=rule), commit_times=commit_times)

    def landed(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's files, including any that arrive as ``<name>.parquet.<tag>``."""
        pattern = f"{self._path(name)}*"
        schema = self.table(name).schema
        return read_landed_changes(self._spark, pattern, schema, files_per_batch)

    def stored_copy(
        self,
        name: str,
        layout: ChangeLayout,
        seed: DataFrame | StructType | None = None,
        **table_options: Any,
    ) -> KeyedTable:
        """Get or create a keyed table, initialized from ``seed`` (default: input table ``name``).

        The initial load is skipped if the table already exists, so a restarted job resumes.
        """
        table = self.warehouse.keyed_table(name)
        seed = self.table(name) if seed is None else seed
        if not table.exists:
            return table.create(seed, layout.keys, **table_options)
        manifest = table.manifest
        columns = seed.names if isinstance(seed, StructType) else seed.columns
        expected = columns, layout.keys, table_options.get("buckets")
        if (manifest.schema.names, manifest.keys, manifest.buckets) != expected:
            raise ValueError(
                f"{table} belongs to another job; give this one its own out_dir"
            )
        return table

    def stored_offsets(self) -> OffsetTable:
        """Return the offset table after inserting any missing entries from ``stream_offsets``."""
        offsets = self.warehouse.offsets
        offsets.insert_missing(self.table("stream_offsets"))
        return offsets

    def replica_sink(
        self,
        table: KeyedTable,
        layout: ChangeLayout,
        mode: ApplyMode = ApplyMode.ORDERED,
    ) -> ReplicaSink:
        return ReplicaSink([table], layout, self.warehouse.quarantine(table.name), mode)

    def report(self, name: str, **metrics: object) -> None:
        """Log a job's metrics and save them to the warehouse."""
        logger.info("%s: %s", name, metrics)
        self.warehouse.report(name).update(lambda _: metrics)

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"
