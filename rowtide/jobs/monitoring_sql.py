"""DuckDB SQL reference queries for the monitoring jobs that have exact results."""

from rowtide.jobs.billing_sql import ADJUSTMENT, LOG_ORDER, hex_sql
from rowtide.jobs.progress_sql import RANKED_BUDGET_PREDICATE, batched_transactions_sql

BATCH_PROGRESS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, batch_no,
           lag({hex_sql("max(start_lsn)")}) OVER (ORDER BY batch_no) AS start_offset,
           {hex_sql("max(start_lsn)")} AS end_offset, sum(n_rows)::BIGINT AS n_input_rows
    FROM ({batched_transactions_sql(table, 50_000, RANKED_BUDGET_PREDICATE)}) GROUP BY batch_no
    """ for table in ("adjustment_changes", "customer_changes"))

HOURLY_OPERATIONS = """
SELECT date_trunc('hour', tran_end_time) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (op_code = 1) AS n_deletes, count(*) FILTER (op_code = 2) AS n_inserts,
       count(*) FILTER (op_code = 4) AS n_updates,
       count(*) FILTER (op_code NOT IN (1, 2, 4)) AS n_ignored
FROM adjustment_changes LEFT JOIN lsn_times USING (start_lsn) GROUP BY ALL
"""

HOT_KEYS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, {ADJUSTMENT.key})::INT AS rank_no,
       {ADJUSTMENT.key}, count(*) AS n_changes, count(*) FILTER (op_code = 1) AS n_deletes,
       count(DISTINCT start_lsn) AS n_transactions,
       count(*) / sum(count(*)) OVER () AS change_share
FROM (SELECT DISTINCT * FROM {ADJUSTMENT.writes})
GROUP BY {ADJUSTMENT.key} QUALIFY rank_no <= 100
"""

DAILY_CONFLATION = f"""
WITH per_key AS (
    SELECT tran_end_time::DATE AS commit_day, {ADJUSTMENT.key}, count(*) AS n,
           last(op_code ORDER BY {LOG_ORDER}) AS last_op
    FROM (SELECT DISTINCT * FROM {ADJUSTMENT.writes}) JOIN lsn_times USING (start_lsn)
    WHERE tran_end_time IS NOT NULL GROUP BY ALL
)
SELECT commit_day, sum(n)::BIGINT AS n_changes, count(*) AS n_keys,
       count(*) FILTER (n > 1) AS n_repeated_keys, count(*) FILTER (last_op = 1) AS n_net_deletes,
       (n_changes - n_keys) / n_changes AS saved_share
FROM per_key GROUP BY commit_day
"""

_ACTIVITY_PER_COLUMN = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {bit + 1} AS column_no,
           count(*) FILTER (('0x0' || right(hex(n.update_mask), 6))::INT >> {bit} & 1 = 1)
               AS n_flagged,
           count(o.op_code) FILTER (o.{name} IS DISTINCT FROM n.{name}) AS n_changed,
           count(o.{name}) FILTER (n.{name} IS NULL) AS n_nulled
    FROM (FROM once WHERE op_code = 4) n
    LEFT JOIN (FROM once WHERE op_code = 3) o USING (start_lsn, seqval)
    """ for bit, name in enumerate(ADJUSTMENT.names))

COLUMN_ACTIVITY = f"""
WITH once AS MATERIALIZED (SELECT DISTINCT * FROM adjustment_changes) {_ACTIVITY_PER_COLUMN}
"""

BALANCES_PER_NATION = """
SELECT coalesce(n_name, 'UNKNOWN') AS n_name, c_mktsegment, count(*) AS n_customers,
       count(*) FILTER (c_acctbal < 0) AS n_overdrawn, coalesce(sum(c_acctbal), 0) AS total_balance
FROM customer_person
LEFT JOIN customer_addr USING (c_custkey)
LEFT JOIN nation ON n_nationkey = c_nationkey
GROUP BY ALL
"""
