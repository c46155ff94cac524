"""DuckDB reference queries for the recovery jobs."""

from dataclasses import replace

from rowtide.jobs.billing_sql import (
    ADJUSTMENT,
    CUSTOMER,
    EXTRACT_LSN,
    STORED_LSN,
    hex_sql,
)

_APPLIED_LSN = f"{hex_sql('start_lsn')} AS applied_lsn"

_AFTER_STORED_OFFSET = f"""
coalesce(start_lsn > (SELECT {STORED_LSN} FROM stream_offsets
                      WHERE app_name = 'crm_replica' AND table_name = 'customer_changes'), true)
"""

RESUMED_CUSTOMERS = f"""
SELECT {CUSTOMER.columns}, {_APPLIED_LSN}
FROM {CUSTOMER.applied("customer_target", _AFTER_STORED_OFFSET)}
"""

RELOADED_CUSTOMERS = f"""
SELECT {CUSTOMER.columns}, {_APPLIED_LSN} FROM {CUSTOMER.applied("customer_target")}
"""

BOOTSTRAPPED_ADJUSTMENTS = f"""
SELECT {ADJUSTMENT.columns}, if(start_lsn IS NULL, 'extract', 'log') AS origin
FROM {ADJUSTMENT.applied("adjustment_source", f"start_lsn > {EXTRACT_LSN}")}
"""

ADJUSTMENTS_WITH_CHANGE_COUNTS = f"""
SELECT {ADJUSTMENT.columns}, {_APPLIED_LSN},
       (SELECT count(*) FROM {ADJUSTMENT.writes} w WHERE {ADJUSTMENT.same_key("w", "r")})
           AS n_changes
FROM {ADJUSTMENT.applied("adjustment_target")} r
"""

ADJUSTMENTS_AFTER_REPLAY = f"""
WITH known AS (
    SELECT {ADJUSTMENT.key} FROM adjustment_target
    UNION SELECT {ADJUSTMENT.key} FROM adjustment_changes WHERE {ADJUSTMENT.has_key}
), keyless AS (
    SELECT DISTINCT * FROM adjustment_changes WHERE NOT ({ADJUSTMENT.has_key})
), mended AS (
    SELECT keyless.* REPLACE (known.client_id AS client_id, known.bill_ent_id AS bill_ent_id),
           'replay' AS origin
    FROM keyless JOIN known ON keyless.adj_id = known.adj_id
        AND coalesce(keyless.client_id = known.client_id, true)
        AND coalesce(keyless.bill_ent_id = known.bill_ent_id, true)
    QUALIFY count(*) OVER (PARTITION BY start_lsn, seqval, op_code) = 1
    UNION ALL SELECT *, 'log' FROM adjustment_changes
)
SELECT {ADJUSTMENT.columns}, coalesce(origin, 'target') AS origin
FROM {replace(ADJUSTMENT, table="mended").applied("adjustment_target")}
"""
