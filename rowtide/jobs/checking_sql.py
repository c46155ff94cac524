"""DuckDB SQL reference queries for the lookup and reconciliation jobs."""

from rowtide.jobs.billing_sql import (
    ADDRESS_COLUMNS,
    ADJUSTMENT,
    EXTRACT_LSN,
    PERSON_COLUMNS,
    differing_columns_sql,
    hex_sql,
)

_REPLICA_AT_EXTRACT = f"""(
SELECT {ADJUSTMENT.columns}
FROM {ADJUSTMENT.applied("adjustment_target", f"start_lsn <= {EXTRACT_LSN}")}
)"""


def _mismatches_sql(
    source: str, target: str, key: str, columns: tuple[str, ...]
) -> str:
    return f"""
    SELECT {key}, 'missing' AS status, NULL AS differing
    FROM {source} ANTI JOIN {target} USING ({key})
    UNION ALL
    SELECT {key}, 'extra', NULL FROM {target} ANTI JOIN {source} USING ({key})
    UNION ALL
    SELECT {key}, 'changed', {differing_columns_sql("s", "t", columns)} AS differing
    FROM {source} s JOIN {target} t USING ({key}) WHERE differing <> ''
    """


_DRIFT = _mismatches_sql(
    "adjustment_source", "adjustment_target", ADJUSTMENT.key, ADJUSTMENT.names
)

REPLICA_MISMATCHES = _mismatches_sql(
    "adjustment_source", _REPLICA_AT_EXTRACT, ADJUSTMENT.key, ADJUSTMENT.names
)

MARKER_STATUS = f"""
WITH committed AS (
    SELECT * FROM {ADJUSTMENT.writes}
    QUALIFY row_number() OVER (PARTITION BY start_lsn, {ADJUSTMENT.key}
                               ORDER BY seqval DESC, op_code DESC) = 1
),
looked_up AS (
    SELECT check_id, marker_adj_id,
           EXISTS (FROM adjustment_target WHERE adj_id = marker_adj_id) AS held,
           (SELECT min(start_lsn) FROM committed
            WHERE adj_id = marker_adj_id AND op_code <> 1) AS seen
    FROM adjustment_checks
)
SELECT check_id, marker_adj_id,
       CASE WHEN held THEN 'present' WHEN seen IS NULL THEN 'never' ELSE 'arrived' END AS status,
       if(held, NULL, {hex_sql("seen")}) AS visible_lsn
FROM looked_up
"""

DRIFT_PER_ENTITY = f"""
SELECT bill_ent_id,
       count(*) FILTER (status = 'source') AS n_source,
       count(*) FILTER (status = 'target') AS n_target,
       count(*) FILTER (status = 'missing') AS n_missing,
       count(*) FILTER (status = 'extra') AS n_extra,
       count(*) FILTER (status = 'changed') AS n_changed,
       n_missing + n_extra + n_changed = 0 AS in_sync
FROM (SELECT bill_ent_id, status FROM ({_DRIFT})
      UNION ALL SELECT bill_ent_id, 'source' FROM adjustment_source
      UNION ALL SELECT bill_ent_id, 'target' FROM adjustment_target)
GROUP BY bill_ent_id
"""

DRIFTED_ENTITIES = f"""
SELECT bill_ent_id, n_source, n_target FROM ({DRIFT_PER_ENTITY}) WHERE NOT in_sync
"""


def _format_value_sql(column: str) -> str:
    is_timestamp = column.endswith(("vld_frm_dt", "vld_to_dt"))
    return (
        f"strftime({column}, '%Y-%m-%d %H:%M:%S.%f')"
        if is_timestamp
        else f"{column}::VARCHAR"
    )


DRIFTED_CELLS = " UNION ALL ".join(f"""
    SELECT {ADJUSTMENT.key}, '{name}' AS column_name,
           {_format_value_sql(f"s.{name}")} AS source_value, {_format_value_sql(f"t.{name}")} AS target_value
    FROM adjustment_source s JOIN adjustment_target t USING ({ADJUSTMENT.key})
    WHERE s.{name} IS DISTINCT FROM t.{name}
    """ for name in ADJUSTMENT.value_names)

SPOT_CHECKS = f"""
WITH replica AS {_REPLICA_AT_EXTRACT},
alike AS (FROM replica INTERSECT FROM adjustment_source)
SELECT check_id, n_source, n_replica, n_equal, n_source = n_equal AND n_replica = n_equal AS passed
FROM adjustment_checks,
LATERAL (SELECT count(*) AS n_source FROM adjustment_source
         WHERE adj_id BETWEEN adj_id_from AND adj_id_to),
LATERAL (SELECT count(*) AS n_replica FROM replica WHERE adj_id BETWEEN adj_id_from AND adj_id_to),
LATERAL (SELECT count(*) AS n_equal FROM alike WHERE adj_id BETWEEN adj_id_from AND adj_id_to)
"""

REPAIRS = f"""
SELECT 2 AS op_code, * FROM adjustment_source ANTI JOIN adjustment_target USING ({ADJUSTMENT.key})
UNION ALL
SELECT 1, * FROM adjustment_target ANTI JOIN adjustment_source USING ({ADJUSTMENT.key})
UNION ALL
SELECT 4, * FROM (FROM adjustment_source EXCEPT FROM adjustment_target)
SEMI JOIN adjustment_target USING ({ADJUSTMENT.key})
"""

FAN_OUT_MISMATCHES = f"""
SELECT 'person' AS target_table, *
FROM ({_mismatches_sql("customer_target", "customer_person", "c_custkey", PERSON_COLUMNS)})
UNION ALL
SELECT 'addr', *
FROM ({_mismatches_sql("customer_target", "customer_addr", "c_custkey", ADDRESS_COLUMNS)})
"""

POINT_LOOKUPS = f"""
SELECT check_id, r.*
FROM adjustment_checks c
JOIN (SELECT {ADJUSTMENT.columns} FROM {ADJUSTMENT.applied("adjustment_target")}) r
    ON adj_id = adj_id_from AND adj_id = adj_id_to
WHERE (c.descr IS NULL OR c.descr = r.descr)
  AND (c.post_dt IS NULL OR c.post_dt = r.post_dt)
  AND (c.src_sys_ref_id IS NULL OR c.src_sys_ref_id = r.src_sys_ref_id)
  AND (c.src_sys_rec_id IS NULL OR c.src_sys_rec_id = r.src_sys_rec_id)
"""

RANGE_LOOKUPS = """
SELECT check_id,
       row_number() OVER (PARTITION BY check_id ORDER BY adj_id, client_id, bill_ent_id) AS row_no,
       t.*
FROM adjustment_checks JOIN adjustment_target t ON adj_id BETWEEN adj_id_from AND adj_id_to
"""
