"""DuckDB reference queries for the replication jobs."""

from rowtide.jobs.billing_sql import (
    ADDRESS_COLUMNS,
    ADJUSTMENT,
    CUSTOMER,
    LOG_ORDER_DESC,
    PERSON_COLUMNS,
    POLL_NO,
)

REPLICATED_ADJUSTMENTS = f"""
SELECT {ADJUSTMENT.columns} FROM {ADJUSTMENT.applied("adjustment_target")}
"""

COMBINED_REPLICAS = f"""
SELECT 'adjustment_target' AS target_table, concat_ws('|', {ADJUSTMENT.key}) AS row_key, *
FROM ({REPLICATED_ADJUSTMENTS})
UNION ALL BY NAME
SELECT 'customer_target' AS target_table, c_custkey::VARCHAR AS row_key, {CUSTOMER.columns}
FROM {CUSTOMER.applied("customer_target")}
"""

_UPSERT_PRIORITY_ORDER = f"{POLL_NO} DESC, op_code <> 1 DESC, {LOG_ORDER_DESC}"
_DELETE_PRIORITY_ORDER = f"{POLL_NO} DESC, op_code = 1 DESC, {LOG_ORDER_DESC}"

ADJUSTMENTS_WITH_DELETES_FIRST = f"""
SELECT {ADJUSTMENT.columns} FROM {ADJUSTMENT.applied("adjustment_target", order=_UPSERT_PRIORITY_ORDER)}
"""

FANNED_OUT_CUSTOMERS = " UNION ALL BY NAME ".join(
    f"""
    SELECT '{label}' AS target_table, {", ".join(columns)}
    FROM {CUSTOMER.applied(target, order=_DELETE_PRIORITY_ORDER)}
    """
    for label, target, columns in [
        ("base", "customer_target", CUSTOMER.names),
        ("person", "customer_person", PERSON_COLUMNS),
        ("addr", "customer_addr", ADDRESS_COLUMNS),
    ]
)

CUSTOMER_PROFILES = f"""
SELECT c_custkey, c_name, c_acctbal,
       translate(trim(c_mktsegment, ' '), 'abcdefghijklmnopqrstuvwxyz',
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS segment,
       n_name
FROM ({CUSTOMER.deciding()}) LEFT JOIN nation ON n_nationkey = c_nationkey
WHERE op_code <> 1
"""

ADJUSTMENTS_PULLED_BY_TIME = f"""
WITH newer AS (SELECT * FROM adjustment_source WHERE vld_frm_dt > TIMESTAMP '2025-03-01')
SELECT *, true AS pulled FROM newer
UNION ALL
SELECT *, false FROM adjustment_target ANTI JOIN newer USING ({ADJUSTMENT.key})
"""

SOFT_DELETED_CUSTOMERS = f"""
WITH decided AS ({CUSTOMER.deciding()})
SELECT {CUSTOMER.columns}, op_code = 1 AS is_deleted, tran_end_time AS changed_at
FROM decided LEFT JOIN lsn_times USING (start_lsn)
UNION ALL
SELECT *, false, NULL FROM customer_target ANTI JOIN decided USING (c_custkey)
"""

ENTITY_TOTALS = f"""
SELECT client_id, bill_ent_id, count(*) AS n_rows, count(*) FILTER (is_cr_adj = 1) AS n_credits,
       coalesce(sum(adj_amt), 0) AS total_amt
FROM ({REPLICATED_ADJUSTMENTS}) GROUP BY ALL
"""

ADJUSTMENTS_WITH_HISTORY_COUNTS = f"""
SELECT {ADJUSTMENT.columns}, coalesce(n, 0) AS n_history
FROM ({REPLICATED_ADJUSTMENTS})
LEFT JOIN (SELECT {ADJUSTMENT.key}, count(*) AS n FROM adjustment_changes GROUP BY ALL)
USING ({ADJUSTMENT.key})
"""
