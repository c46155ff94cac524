"""DuckDB reference queries for the partitioning jobs."""

from rowtide.jobs.billing_sql import ADJUSTMENT, POLL_NO, POSITION_TEXT


def _ntile_groups_sql(table: str, column: str) -> str:
    return f"""(
    SELECT {column}, ntile(12) OVER (ORDER BY {column})::INT AS group_no
    FROM (SELECT DISTINCT {column} FROM {table} WHERE {column} IS NOT NULL)
    )"""


KEY_TEXT_CHUNKS = """
WITH numbered AS (
    SELECT c_custkey, row_number() OVER (ORDER BY c_custkey::VARCHAR) - 1 AS i,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT c_custkey FROM customer_changes WHERE c_custkey IS NOT NULL)
)
SELECT coalesce(if(n < 12, 1, i // (n // 12) + 1), 0)::INT AS part_no,
       min(c_custkey::VARCHAR) AS first_value, max(c_custkey::VARCHAR) AS last_value,
       count(DISTINCT c_custkey) AS n_values, count(*) AS n_rows
FROM customer_changes LEFT JOIN numbered USING (c_custkey) GROUP BY ALL
"""

EQUAL_ID_RANGES = f"""
SELECT coalesce(group_no, 0) AS part_no, min(adj_id) AS lower_bound, max(adj_id) AS upper_bound,
       count(DISTINCT adj_id) AS n_values, count(*) AS n_rows
FROM adjustment_changes LEFT JOIN {_ntile_groups_sql("adjustment_changes", "adj_id")} USING (adj_id)
GROUP BY ALL
"""

MONTHLY_ID_RANGES = """
WITH ranges AS (
    SELECT date_trunc('month', post_dt)::DATE AS post_month, min(adj_id) AS lower_bound,
           max(adj_id) AS upper_bound, count(DISTINCT adj_id) AS n_values
    FROM adjustment_target WHERE post_dt IS NOT NULL GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM adjustment_changes WHERE adj_id BETWEEN lower_bound AND upper_bound)
           AS n_rows,
       (SELECT count(*) FROM ranges o WHERE o.post_month <> r.post_month
        AND o.lower_bound <= r.upper_bound AND r.lower_bound <= o.upper_bound) AS n_overlaps
FROM ranges r
"""

CHANGES_BY_DATE_RANGE = f"""
SELECT coalesce(group_no, 0) AS part_no, {POSITION_TEXT}, op_code, {ADJUSTMENT.columns}
FROM adjustment_changes LEFT JOIN {_ntile_groups_sql("adjustment_changes", "post_dt")} USING (post_dt)
"""

CACHED_RANGE_LOADS = f"""
WITH tops AS (
    SELECT group_no, max(c_custkey) AS top FROM {_ntile_groups_sql("customer_target", "c_custkey")}
    GROUP BY ALL
),
placed AS (
    SELECT {POLL_NO} AS batch_no, c_custkey,
           (SELECT min(group_no) FROM tops WHERE top >= c_custkey) AS group_no
    FROM customer_changes
)
SELECT batch_no, if(c_custkey IS NULL, 0, coalesce(group_no, 12)) AS part_no, count(*) AS n_rows,
       min(c_custkey) AS min_key, max(c_custkey) AS max_key
FROM placed GROUP BY ALL
"""
