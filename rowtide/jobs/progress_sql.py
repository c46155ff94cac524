"""DuckDB reference queries for the offset tracking jobs."""

from rowtide.jobs.billing_sql import (
    COMBINED_CHANGE_LOGS,
    CHANGE_TABLE_NAMES,
    STORED_LSN,
    hex_sql,
)

# Whether a transaction with n_rows rows can be added to a batch that already has rows_before rows.
STRICT_BUDGET_PREDICATE = "rows_before + n_rows <= max_events"
RANKED_BUDGET_PREDICATE = "rows_before < max_events"

LOG_BOUNDS = f"""
WITH bounds AS (
    SELECT table_name, min(start_lsn) AS low, max(start_lsn) AS high, count(start_lsn) AS n_rows,
           count(DISTINCT start_lsn) AS n_transactions
    FROM {CHANGE_TABLE_NAMES} LEFT JOIN ({COMBINED_CHANGE_LOGS}) USING (table_name) GROUP BY ALL
)
SELECT table_name, {hex_sql("low")} AS first_lsn, {hex_sql("high")} AS last_lsn,
       (SELECT tran_end_time FROM lsn_times WHERE start_lsn = low) AS first_time,
       (SELECT tran_end_time FROM lsn_times WHERE start_lsn = high) AS last_time,
       n_rows, n_transactions
FROM bounds
"""

TRANSACTION_INDEX = f"""
SELECT {hex_sql("start_lsn")} AS strlsn, count(*) AS n_rows,
       count(*) FILTER (op_code = 1) AS n_deletes, count(*) FILTER (op_code IN (2, 4)) AS n_upserts,
       max(row_no) AS running_rows, min(row_no) AS first_rank
FROM (SELECT *, row_number() OVER (ORDER BY start_lsn) AS row_no FROM adjustment_changes)
GROUP BY start_lsn
"""

_CONSUMERS = f"""
SELECT app_name, table_name, {STORED_LSN} AS stored
FROM stream_offsets SEMI JOIN {CHANGE_TABLE_NAMES} USING (table_name)
"""


def _next_offsets_sql(budget_predicate: str) -> str:
    return f"""
    WITH sizes AS (
        SELECT table_name, start_lsn, count(*) AS n_rows FROM ({COMBINED_CHANGE_LOGS}) GROUP BY ALL
    ),
    ahead AS (
        SELECT c.*, max_events, s.start_lsn, s.n_rows, coalesce(own.n_rows, 0) AS rows_at_offset,
               sum(s.n_rows) OVER (PARTITION BY app_name, c.table_name, max_events
                                   ORDER BY s.start_lsn) - s.n_rows AS rows_before
        FROM (SELECT *, unnest([100, 50000]) AS max_events FROM ({_CONSUMERS})) c
        LEFT JOIN sizes own ON own.table_name = c.table_name AND own.start_lsn = stored
        LEFT JOIN sizes s ON s.table_name = c.table_name AND coalesce(s.start_lsn > stored, true)
    ),
    judged AS (SELECT *, if(stored IS NULL, rows_before = 0, {budget_predicate}) AS taken FROM ahead)
    SELECT app_name, table_name, max_events,
           {hex_sql("coalesce(max(start_lsn) FILTER (taken), stored)")} AS next_offset,
           coalesce(sum(n_rows) FILTER (taken), 0)::BIGINT AS n_rows,
           CASE WHEN stored IS NULL THEN 'first' WHEN bool_or(taken) THEN 'advanced'
                WHEN count(start_lsn) > 0 THEN 'stalled' ELSE 'caught_up' END AS status
    FROM judged GROUP BY app_name, table_name, max_events, stored
    """


STRICT_NEXT_OFFSETS = _next_offsets_sql(STRICT_BUDGET_PREDICATE)
RANKED_NEXT_OFFSETS = _next_offsets_sql(RANKED_BUDGET_PREDICATE)
INCLUSIVE_NEXT_OFFSETS = _next_offsets_sql(
    f"rows_at_offset + {STRICT_BUDGET_PREDICATE}"
)


def batched_transactions_sql(table: str, max_events: int, budget_predicate: str) -> str:
    """Build a recursive query that assigns a ``batch_no`` to each transaction in a change table."""
    return f"""
    WITH RECURSIVE sizes AS MATERIALIZED (
        SELECT start_lsn, count(*) AS n_rows, {max_events} AS max_events,
               sum(count(*)) OVER (ORDER BY start_lsn)::BIGINT AS running
        FROM {table} GROUP BY start_lsn
    ),
    ends(batch_no, done) AS (
        SELECT 0::BIGINT, min(running) FROM sizes
        UNION ALL
        SELECT batch_no + 1, max(running)
        FROM (SELECT *, running - n_rows - done AS rows_before
              FROM ends JOIN sizes ON running > done)
        WHERE rows_before = 0 OR {budget_predicate}
        GROUP BY batch_no
    )
    SELECT sizes.*, batch_no FROM sizes ASOF JOIN ends ON running <= done
    """


def _batch_plans_sql(budget_predicate: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT max_events, batch_no,
               {hex_sql("lag(max(start_lsn)) OVER (ORDER BY batch_no)")} AS after_lsn,
               {hex_sql("max(start_lsn)")} AS through_lsn,
               count(*) AS n_transactions, sum(n_rows)::BIGINT AS n_rows
        FROM ({batched_transactions_sql("adjustment_changes", budget, budget_predicate)})
        GROUP BY max_events, batch_no
        """ for budget in (100, 50000))


RANKED_BATCH_PLANS = _batch_plans_sql(RANKED_BUDGET_PREDICATE)
STRICT_BATCH_PLANS = f"SELECT *, n_rows > max_events AS oversized FROM ({_batch_plans_sql(STRICT_BUDGET_PREDICATE)})"

# Increment the 10-byte LSN as two 5-byte halves, carrying from the low half to the high half.
NEXT_POSSIBLE_OFFSETS = f"""
WITH halves AS (
    SELECT {hex_sql("start_lsn")} AS strlsn, strlsn[:12]::BIGINT AS high,
           ('0x' || strlsn[13:])::BIGINT + 1 AS low, 1::BIGINT << 40 AS base
    FROM lsn_times
)
SELECT strlsn,
       if(high + low // base < base, printf('0x%010x%010x', high + low // base, low % base), NULL)
           AS next_text,
       unhex(next_text[3:]) AS next_bytes
FROM halves
"""

COMMITTED_OFFSETS = f"""
WITH ends AS (
    SELECT unnest(['billing_replica', 'warehouse_sync']) AS app_name, table_name,
           {hex_sql("max(start_lsn)")} AS last_offset
    FROM ({COMBINED_CHANGE_LOGS}) GROUP BY table_name
)
SELECT * FROM ends
UNION ALL
SELECT * FROM stream_offsets ANTI JOIN ends USING (app_name, table_name)
"""

CONSUMER_LAG = f"""
SELECT app_name, c.table_name, stored IS NOT NULL AS has_offset, count(l.start_lsn) AS n_rows,
       count(DISTINCT l.start_lsn) AS n_transactions,
       min(tran_end_time) AS oldest_time, max(tran_end_time) AS newest_time
FROM ({_CONSUMERS}) c
LEFT JOIN ({COMBINED_CHANGE_LOGS}) l ON l.table_name = c.table_name AND coalesce(l.start_lsn > stored, true)
LEFT JOIN lsn_times USING (start_lsn)
GROUP BY ALL
"""
