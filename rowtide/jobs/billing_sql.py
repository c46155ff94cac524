"""DuckDB SQL fragments shared by the jobs' reference queries."""

from __future__ import annotations

from dataclasses import dataclass

from rowtide.jobs.billing import ADJUSTMENT_RULES

FIRST_POLL_LSN = "unhex('00010000000000000000')"
EXTRACT_LSN = "unhex('00010100000000000000')"
POLL_NO = (
    f"((start_lsn > {FIRST_POLL_LSN})::BIGINT + (start_lsn > {EXTRACT_LSN})::BIGINT)"
)

LOG_ORDER = "start_lsn, seqval, op_code"
LOG_ORDER_DESC = "start_lsn DESC, seqval DESC, op_code DESC"

# An offset table's last_offset as bytes, or null if it is malformed.
STORED_LSN = """
CASE WHEN regexp_full_match(last_offset, '0x[0-9a-fA-F]{20}') THEN unhex(last_offset[3:]) END
"""

COMBINED_CHANGE_LOGS = """
SELECT 'adjustment_changes' AS table_name, start_lsn, seqval, op_code FROM adjustment_changes
UNION ALL
SELECT 'customer_changes', start_lsn, seqval, op_code FROM customer_changes
"""
CHANGE_TABLE_NAMES = (
    "(VALUES ('adjustment_changes'), ('customer_changes')) names(table_name)"
)


def hex_sql(expr: str) -> str:
    return f"'0x' || lower(hex({expr}))"


POSITION_TEXT = f"{hex_sql('start_lsn')} AS strlsn, {hex_sql('seqval')} AS seq_text"


def differing_columns_sql(left: str, right: str, columns: tuple[str, ...]) -> str:
    """Build SQL for a comma-separated list of the columns that differ between two table aliases."""
    cases = [
        f"if({left}.{col} IS DISTINCT FROM {right}.{col}, '{col}', NULL)"
        for col in columns
    ]
    return f"concat_ws(',', {', '.join(cases)})"


@dataclass(frozen=True)
class ChangeLogSqlBuilder:
    """Builds SQL fragments for a single change table."""

    table: str
    key_names: tuple[str, ...]
    names: tuple[str, ...]

    @property
    def key(self) -> str:
        return ", ".join(self.key_names)

    @property
    def columns(self) -> str:
        return ", ".join(self.names)

    @property
    def value_names(self) -> tuple[str, ...]:
        return tuple(col for col in self.names if col not in self.key_names)

    @property
    def has_key(self) -> str:
        return " AND ".join(f"{col} IS NOT NULL" for col in self.key_names)

    @property
    def writes(self) -> str:
        """Subquery selecting the deletes and upserts whose key columns are all non-null."""
        return f"(SELECT * FROM {self.table} WHERE op_code IN (1, 2, 4) AND {self.has_key})"

    def same_key(self, left: str, right: str) -> str:
        return " AND ".join(f"{left}.{col} = {right}.{col}" for col in self.key_names)

    def deciding(self, predicate: str = "true", order: str = LOG_ORDER_DESC) -> str:
        """Build a query for each key's first write in ``order`` (by default, the latest)."""
        return f"""
        SELECT * FROM {self.writes} WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY {self.key} ORDER BY {order}) = 1
        """

    def applied(
        self, target: str, predicate: str = "true", order: str = LOG_ORDER_DESC
    ) -> str:
        """Build a subquery merging the log into ``target``; untouched rows get a null start_lsn."""
        return f"""(
        WITH decided AS ({self.deciding(predicate, order)})
        SELECT * FROM {target} ANTI JOIN decided USING ({self.key})
        UNION ALL BY NAME
        SELECT * FROM decided WHERE op_code <> 1
        )"""


ADJUSTMENT = ChangeLogSqlBuilder(
    "adjustment_changes",
    ("client_id", "bill_ent_id", "adj_id"),
    tuple(ADJUSTMENT_RULES.columns),
)
CUSTOMER = ChangeLogSqlBuilder(
    "customer_changes",
    ("c_custkey",),
    (
        "c_custkey",
        "c_name",
        "c_address",
        "c_nationkey",
        "c_phone",
        "c_acctbal",
        "c_mktsegment",
        "c_comment",
    ),
)
PERSON_COLUMNS = ("c_custkey", "c_name", "c_acctbal", "c_mktsegment")
ADDRESS_COLUMNS = ("c_custkey", "c_address", "c_nationkey", "c_phone")
