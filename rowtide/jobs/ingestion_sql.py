"""DuckDB SQL reference queries for the ingestion jobs."""

from rowtide.jobs.billing_sql import (
    ADJUSTMENT,
    CUSTOMER,
    EXTRACT_LSN,
    FIRST_POLL_LSN,
    LOG_ORDER,
    POSITION_TEXT,
    STORED_LSN,
    hex_sql,
)
from rowtide.jobs.progress_sql import STRICT_BUDGET_PREDICATE, batched_transactions_sql

ADJUSTMENT_HISTORY = f"""
SELECT {POSITION_TEXT}, op_code, {hex_sql("update_mask")} AS mask_text, command_id,
       tran_end_time AS lsn_time, {ADJUSTMENT.columns}
FROM adjustment_changes LEFT JOIN lsn_times USING (start_lsn)
"""

INGESTED_EVENTS = "SELECT event_id::VARCHAR AS offset_text, * FROM events"

RECEIVED_TRANSACTIONS = f"""
SELECT {hex_sql("start_lsn")} AS strlsn, n_rows, tran_end_time AS lsn_time, batch_no, max_events
FROM ({batched_transactions_sql("customer_changes", 50000, STRICT_BUDGET_PREDICATE)})
LEFT JOIN lsn_times USING (start_lsn)
"""

CHANGE_PROBLEMS = f"""
SELECT {POSITION_TEXT}, op_code, column_name, reason, count(*) AS n_copies
FROM adjustment_changes, LATERAL (VALUES
    ('op_code', 'unknown_op', op_code NOT IN (1, 2, 3, 4)),
    ('client_id', 'null_key', client_id IS NULL),
    ('bill_ent_id', 'null_key', bill_ent_id IS NULL),
    ('adj_id', 'null_key', adj_id IS NULL),
    ('ver', 'null_required', ver IS NULL),
    ('adj_typ_ref_id', 'null_required', adj_typ_ref_id IS NULL),
    ('bill_ent_schd_id', 'null_required', bill_ent_schd_id IS NULL),
    ('adj_amt', 'null_required', adj_amt IS NULL),
    ('vld_frm_dt', 'null_required', vld_frm_dt IS NULL),
    ('src_sys_ref_id', 'null_required', src_sys_ref_id IS NULL),
    ('descr', 'too_long', length(descr) > 50),
    ('src_sys_ref_id', 'too_long', length(src_sys_ref_id) > 10),
    ('src_sys_rec_id', 'too_long', length(src_sys_rec_id) > 150)
) checks(column_name, reason, offends)
WHERE offends GROUP BY ALL
"""

EXPORTED_CHANGES = f"""
SELECT row_number() OVER (ORDER BY {LOG_ORDER}) AS row_no, {POSITION_TEXT}, op_code,
       tran_end_time AS lsn_time, {ADJUSTMENT.columns}
FROM adjustment_changes LEFT JOIN lsn_times USING (start_lsn)
WHERE start_lsn > {FIRST_POLL_LSN} AND start_lsn <= {EXTRACT_LSN}
"""

COMPACTED_LOG = f"""
SELECT {POSITION_TEXT}, op_code, {ADJUSTMENT.columns}
FROM (({ADJUSTMENT.deciding(f"start_lsn <= {EXTRACT_LSN}")})
      UNION
      SELECT * FROM adjustment_changes WHERE start_lsn > {EXTRACT_LSN})
"""

UNCONSUMED_CHANGES = f"""
SELECT {POSITION_TEXT}, op_code, {CUSTOMER.columns} FROM customer_changes
WHERE coalesce(start_lsn > (SELECT min({STORED_LSN}) FROM stream_offsets
                            WHERE table_name = 'customer_changes'), true)
"""

CUSTOMER_EVENTS = f"""
WITH images AS (
    SELECT DISTINCT start_lsn, seqval, op_code, least(op_code, 3) AS kind_no,
           struct_pack({CUSTOMER.columns}) AS image
    FROM customer_changes
), events AS (
    SELECT start_lsn, seqval, kind_no, earlier.image AS old_image, later.image AS new_image
    FROM (FROM images WHERE op_code IN (1, 3)) AS earlier
    FULL JOIN (FROM images WHERE op_code IN (2, 4)) AS later USING (start_lsn, seqval, kind_no)
)
SELECT {hex_sql("start_lsn")} AS strlsn,
       row_number() OVER (PARTITION BY start_lsn ORDER BY seqval, kind_no) AS event_no,
       count(*) OVER (PARTITION BY start_lsn) AS n_events, tran_end_time AS lsn_time,
       ['delete', 'insert', 'update'][kind_no] AS kind, old_image, new_image
FROM events LEFT JOIN lsn_times USING (start_lsn)
"""
