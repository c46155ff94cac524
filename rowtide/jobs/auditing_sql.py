"""DuckDB reference queries for the auditing jobs."""

from rowtide.jobs.billing_sql import (
    ADJUSTMENT,
    COMBINED_CHANGE_LOGS,
    CUSTOMER,
    FIRST_POLL_LSN,
    LOG_ORDER,
    POSITION_TEXT,
    differing_columns_sql,
    hex_sql,
)

# Deduplicated writes, preceded by the initial load rows as inserts with a null LSN.
_TIMELINE = f"""(
SELECT DISTINCT * FROM {ADJUSTMENT.writes}
UNION ALL BY NAME
SELECT *, 2 AS op_code FROM adjustment_target
)"""
_KEY_WINDOW = (
    f"(PARTITION BY {ADJUSTMENT.key} ORDER BY start_lsn NULLS FIRST, seqval, op_code)"
)

IMPOSSIBLE_CHANGES = f"""
WITH states AS (
    SELECT *, coalesce(lag(op_code) OVER per_key <> 1, false) AS was_live,
           lag(start_lsn) OVER per_key AS previous
    FROM {_TIMELINE} WINDOW per_key AS {_KEY_WINDOW}
)
SELECT {POSITION_TEXT}, op_code, {ADJUSTMENT.key},
       CASE op_code WHEN 1 THEN 'delete_on_absent' WHEN 2 THEN 'insert_on_live'
            ELSE 'update_on_absent' END AS anomaly,
       {hex_sql("previous")} AS previous_lsn
FROM states WHERE was_live = (op_code = 2)
"""

OLD_IMAGE_CONFLICTS = f"""
WITH old_images AS (
    SELECT DISTINCT *, start_lsn || seqval AS moment FROM adjustment_changes
    WHERE op_code IN (1, 3) AND {ADJUSTMENT.has_key}
),
states AS (
    SELECT *, coalesce(start_lsn || seqval, ''::BLOB) AS moment FROM {_TIMELINE}
    QUALIFY op_code = max(op_code) OVER (PARTITION BY {ADJUSTMENT.key}, start_lsn, seqval)
)
SELECT {hex_sql("o.start_lsn")} AS strlsn, {hex_sql("o.seqval")} AS seq_text, o.op_code,
       o.client_id, o.bill_ent_id, o.adj_id,
       {differing_columns_sql("o", "held", ADJUSTMENT.names)} AS differing
FROM old_images o ASOF JOIN states held
    ON {ADJUSTMENT.same_key("o", "held")} AND o.moment > held.moment
WHERE held.op_code <> 1 AND differing <> ''
"""

REDELIVERED_RUNS = f"""
WITH transactions AS (
    SELECT start_lsn, sum(copies) - count(*) AS extra_rows, max(copies) AS copies,
           row_number() OVER (ORDER BY start_lsn) AS place
    FROM (SELECT {LOG_ORDER}, count(*) AS copies FROM adjustment_changes GROUP BY ALL)
    GROUP BY start_lsn
)
SELECT {hex_sql("min(start_lsn)")} AS first_lsn, {hex_sql("max(start_lsn)")} AS last_lsn,
       count(*) AS n_transactions, sum(extra_rows)::BIGINT AS n_extra_rows,
       max(copies) AS max_copies
FROM (SELECT *, place - row_number() OVER (ORDER BY place) AS run
      FROM transactions WHERE copies > 1)
GROUP BY run
"""

BACKDATED_COMMITS = f"""
SELECT {hex_sql("start_lsn")} AS strlsn, tran_end_time AS lsn_time,
       max(tran_end_time) OVER (ORDER BY start_lsn) AS clock_time,
       epoch_us(clock_time) - epoch_us(lsn_time) AS behind_us
FROM lsn_times QUALIFY behind_us > 0
"""

_VERSIONS = f"""(
SELECT *, lead(start_lsn) OVER per_key AS next_lsn, lead(op_code) OVER per_key AS next_op
FROM {_TIMELINE} WINDOW per_key AS {_KEY_WINDOW} QUALIFY op_code <> 1
)"""

ROW_VERSIONS = f"""
SELECT {ADJUSTMENT.columns}, row_number() OVER {_KEY_WINDOW} AS version_no,
       {hex_sql("start_lsn")} AS from_lsn, {hex_sql("next_lsn")} AS to_lsn,
       CASE WHEN next_op = 1 THEN 'delete' WHEN next_op > 1 THEN 'upsert' END AS ended_by,
       (SELECT tran_end_time FROM lsn_times t WHERE t.start_lsn = v.start_lsn) AS from_time,
       (SELECT tran_end_time FROM lsn_times t WHERE t.start_lsn = v.next_lsn) AS to_time
FROM {_VERSIONS} v
"""

_RESTORE_POINT_FILTER = """
start_lsn <= (SELECT max(start_lsn) FROM lsn_times WHERE tran_end_time <= '2025-03-18 12:00:00')
"""

RESTORED_ADJUSTMENTS = f"""
SELECT {ADJUSTMENT.columns} FROM {ADJUSTMENT.applied("adjustment_target", _RESTORE_POINT_FILTER)}
"""

UNDO_ACTIONS = f"""
WITH earliest AS (
    SELECT *, {hex_sql("start_lsn")} AS first_lsn FROM adjustment_changes
    WHERE start_lsn > {FIRST_POLL_LSN} AND op_code BETWEEN 1 AND 4 AND {ADJUSTMENT.has_key}
    QUALIFY row_number() OVER (PARTITION BY {ADJUSTMENT.key} ORDER BY {LOG_ORDER}) = 1
)
SELECT {ADJUSTMENT.columns}, 'restore' AS undo_action, first_lsn
FROM earliest WHERE op_code IN (1, 3)
UNION ALL BY NAME
SELECT {ADJUSTMENT.key}, if(op_code = 2, 'remove', 'unknown') AS undo_action, first_lsn
FROM earliest WHERE op_code IN (2, 4)
"""

CLOSING_TOTALS = f"""
WITH cuts AS (
    SELECT closing_day,
           (SELECT max(start_lsn) FROM lsn_times WHERE tran_end_time::DATE <= closing_day) AS cut
    FROM (SELECT DISTINCT tran_end_time::DATE AS closing_day FROM lsn_times)
    WHERE closing_day IS NOT NULL
)
SELECT closing_day, client_id, count(*) AS n_rows, coalesce(sum(adj_amt), 0) AS total_amt
FROM cuts JOIN {_VERSIONS} ON coalesce(start_lsn <= cut, true) AND coalesce(next_lsn > cut, true)
GROUP BY ALL
"""

CHANGED_CELLS = " UNION ".join(f"""
    SELECT {POSITION_TEXT}, '{name}' AS column_name, n.c_custkey,
           o.{name}::VARCHAR AS old_value, n.{name}::VARCHAR AS new_value
    FROM customer_changes o JOIN customer_changes n USING (start_lsn, seqval)
    WHERE o.op_code = 3 AND n.op_code = 4 AND o.{name} IS DISTINCT FROM n.{name}
    """ for name in CUSTOMER.names)

KEY_MOVE_CHAINS = f"""
WITH RECURSIVE marks AS (
    SELECT *, lead((start_lsn, seqval, op_code)) OVER (PARTITION BY k ORDER BY {LOG_ORDER}) AS next
    FROM (SELECT DISTINCT {LOG_ORDER}, [{ADJUSTMENT.key}] AS k FROM adjustment_changes
          WHERE op_code IN (1, 2) AND {ADJUSTMENT.has_key})
),
moves AS (
    SELECT start_lsn, seqval, (start_lsn, seqval, 1) AS place, d.k AS old, i.k AS new, i.next
    FROM marks d JOIN marks i USING (start_lsn, seqval)
    WHERE d.op_code = 1 AND i.op_code = 2 AND d.k <> i.k
),
chains AS (
    SELECT start_lsn, seqval, old, new, next, 1::BIGINT AS n_moves, start_lsn AS reached
    FROM moves m WHERE NOT EXISTS (FROM moves earlier WHERE earlier.next = m.place)
    UNION ALL
    SELECT c.start_lsn, c.seqval, c.old, m.new, m.next, n_moves + 1, m.start_lsn
    FROM chains c JOIN moves m ON c.next = m.place
)
SELECT {POSITION_TEXT},
       old[1] AS old_client_id, old[2] AS old_bill_ent_id, old[3] AS old_adj_id,
       new[1] AS new_client_id, new[2] AS new_bill_ent_id, new[3] AS new_adj_id,
       n_moves, {hex_sql("reached")} AS last_lsn
FROM chains QUALIFY n_moves = max(n_moves) OVER (PARTITION BY start_lsn, seqval)
"""

ALIGNED_TRANSACTIONS = f"""
SELECT {hex_sql("start_lsn")} AS strlsn,
       count(*) FILTER (op_code IN (1, 2, 4) AND table_name = 'adjustment_changes')
           AS n_adjustment_changes,
       count(*) FILTER (op_code IN (1, 2, 4) AND table_name = 'customer_changes')
           AS n_customer_changes,
       n_adjustment_changes > 0 AND n_customer_changes > 0 AS spans_both,
       tran_end_time AS lsn_time, epoch_us(tran_end_time) - epoch_us(tran_begin_time) AS duration_us
FROM (SELECT DISTINCT * FROM ({COMBINED_CHANGE_LOGS})) LEFT JOIN lsn_times USING (start_lsn)
GROUP BY start_lsn, tran_begin_time, tran_end_time
"""
