"""DuckDB SQL reference queries for the merge jobs."""

from rowtide.jobs.billing_sql import (
    ADJUSTMENT,
    LOG_ORDER,
    POLL_NO,
    POSITION_TEXT,
    differing_columns_sql,
)

ROUTED_CHANGES = f"""
SELECT CASE WHEN op_code NOT IN (1, 2, 4) THEN 'ignored'
            WHEN NOT ({ADJUSTMENT.has_key}) THEN 'quarantine'
            WHEN op_code = 1 THEN 'delete' ELSE 'upsert' END AS route,
       {ADJUSTMENT.columns}
FROM adjustment_changes
"""

LATEST_UPSERTS = f"""
SELECT {ADJUSTMENT.columns}, {POSITION_TEXT}, op_code FROM ({ADJUSTMENT.deciding("op_code <> 1")})
"""


def _join_upserts_to_later_deletes_sql(join_type: str) -> str:
    return f"""
    SELECT {POSITION_TEXT}, op_code, {ADJUSTMENT.columns}
    FROM {ADJUSTMENT.writes} u {join_type} JOIN (FROM adjustment_changes WHERE op_code = 1) d
        ON {ADJUSTMENT.same_key("u", "d")} AND (d.start_lsn, d.seqval) > (u.start_lsn, u.seqval)
    WHERE op_code <> 1
    """


SUPERSEDED_UPSERTS = _join_upserts_to_later_deletes_sql("SEMI")
SURVIVING_UPSERTS = _join_upserts_to_later_deletes_sql("ANTI")

NET_CHANGES = f"""
SELECT {ADJUSTMENT.columns}, {POSITION_TEXT}, op_code = 1 AS is_delete,
       (SELECT count(DISTINCT ({LOG_ORDER})) FROM {ADJUSTMENT.writes} w
        WHERE {ADJUSTMENT.same_key("w", "d")}) AS n_changes
FROM ({ADJUSTMENT.deciding()}) d
"""

PUT_OUTCOMES = f"""
SELECT *, 'inserted' AS outcome
FROM adjustment_source ANTI JOIN adjustment_target USING ({ADJUSTMENT.key})
UNION ALL
SELECT *, 'replaced' FROM adjustment_source SEMI JOIN adjustment_target USING ({ADJUSTMENT.key})
UNION ALL
SELECT *, 'kept' FROM adjustment_target ANTI JOIN adjustment_source USING ({ADJUSTMENT.key})
"""

NEVER_DELETED_ROWS = f"""
SELECT * FROM adjustment_target
ANTI JOIN (FROM adjustment_changes WHERE op_code = 1) USING ({ADJUSTMENT.key})
"""

BACKLOG_OUTCOMES = f"""
WITH decided AS ({ADJUSTMENT.deciding()})
SELECT *, 'untouched' AS outcome FROM adjustment_target ANTI JOIN decided USING ({ADJUSTMENT.key})
UNION ALL BY NAME
SELECT {", ".join(f"d.{name}" for name in ADJUSTMENT.names)},
       CASE WHEN t.adj_id IS NULL THEN 'inserted'
            WHEN {differing_columns_sql("d", "t", ADJUSTMENT.names)} = '' THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM decided d LEFT JOIN adjustment_target t USING ({ADJUSTMENT.key}) WHERE op_code <> 1
UNION ALL BY NAME
SELECT {ADJUSTMENT.key}, if(t.adj_id IS NULL, 'no_effect', 'deleted') AS outcome
FROM decided LEFT JOIN adjustment_target t USING ({ADJUSTMENT.key}) WHERE op_code = 1
"""

MODE_DIVERGENCE = f"""
SELECT {POLL_NO} AS batch_no, {ADJUSTMENT.key},
       count(*) FILTER (op_code = 1) AS n_deletes, count(*) FILTER (op_code <> 1) AS n_upserts,
       if(last(op_code ORDER BY {LOG_ORDER}) = 1, 'deletes_first', 'upserts_first') AS wrong_mode
FROM (SELECT DISTINCT * FROM {ADJUSTMENT.writes})
GROUP BY ALL HAVING n_deletes > 0 AND n_upserts > 0
"""
