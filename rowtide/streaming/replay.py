"""Replay corrected changes from quarantine into a replica that may hold newer changes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import functions as F

from rowtide.layout import ChangeLayout
from rowtide.operators.changes import latest_change_per_key
from rowtide.scratch import materialize, temporary_steps
from rowtide.streaming.batch import Transform
from rowtide.tables import KeyedTable, StoredTable


class ReplayCounts(NamedTuple):
    """Counts of changes that were applied, corrected but superseded, or left in quarantine."""

    n_applied: int = 0
    n_outdated: int = 0
    n_left: int = 0


def replay_quarantine(
    replica: KeyedTable,
    quarantine: StoredTable,
    layout: ChangeLayout,
    repair: Transform,
) -> ReplayCounts:
    """Merge the changes that have a complete key after ``repair``; keep the rest in quarantine.

    ``repair`` must return every input row. The replica must be versioned by log position, so that
    newer changes are detected even for deleted keys. Offsets are left unchanged, and a partially
    failed replay is safe to retry.
    """
    if list(replica.manifest.version_by) != layout.position:
        raise ValueError(f"{replica} isn't versioned by {layout.position}")
    if not quarantine.exists:
        return ReplayCounts()
    with temporary_steps(replica.spark):
        changes = materialize(repair(quarantine.read()))
        n_corrected, n_changes = changes.agg(
            F.count_if(layout.has_key), F.count("*")
        ).first()
        if not n_corrected:
            return ReplayCounts(n_left=n_changes)

        position = F.struct(*layout.position)
        latest = latest_change_per_key(changes, layout)
        existing = replica.rows_with_keys(latest, with_deleted=True)
        joined = latest.join(
            existing.select(*layout.keys, position.alias("_held")),
            [*layout.keys],
            "left",
        )
        newer_changes = materialize(
            joined.filter(F.isnull("_held") | (position > F.col("_held")))
        )
        replica.merge(newer_changes, layout.is_delete)
        quarantine.rewrite(changes.filter(~layout.has_key))
        n_applied = newer_changes.count()
    return ReplayCounts(n_applied, n_corrected - n_applied, n_changes - n_corrected)
