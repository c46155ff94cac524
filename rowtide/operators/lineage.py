"""Trace row lineage across key changes and transaction dependencies across shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.lsn import hex_text
from rowtide.layout import DELETE, INSERT, LSN_TEXT, SEQ_TEXT, ChangeLayout
from rowtide.operators.changes import filter_applicable_changes
from rowtide.operators.components import connected_components
from rowtide.operators.running import previous_row, with_running
from rowtide.operators.skew import salted_join
from rowtide.scratch import materialize


def find_key_changes(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Find updates that changed a row's key, which are logged as a delete and an insert.

    ``move`` is the pair's shared log position, and ``old`` and ``new`` are the keys. If the old
    key's preceding insert or delete was an insert, ``inserted_at`` is its position.
    """
    inserts_and_deletes = changes.filter(
        F.col(layout.op).isin(DELETE, INSERT) & layout.has_key
    ).select(*layout.keys, *layout.position)
    history = with_running(
        inserts_and_deletes,
        {"previous": previous_row(*layout.position)},
        order=layout.position,
        by=layout.keys,
        drop_copies=True,
    )
    key = F.struct(*layout.keys)
    previous = F.col("previous")
    follows_insert = layout.is_delete & (previous[layout.op] == INSERT)
    key_pairs = history.groupBy(F.struct(layout.lsn, layout.seq).alias("move")).agg(
        F.max(F.when(layout.is_delete, key)).alias("old"),
        F.max(F.when(~layout.is_delete, key)).alias("new"),
        F.max(F.when(follows_insert, previous.dropFields(f"`{layout.op}`"))).alias(
            "inserted_at"
        ),
    )
    return key_pairs.filter(F.col("old") != F.col("new"))


def find_key_change_chains(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Return one row per chain of key changes to a record, with its original and final keys."""
    change_position, insert_position = (
        F.concat(F.col(name)[layout.lsn], F.col(name)[layout.seq])
        for name in ("move", "inserted_at")
    )
    key_changes = materialize(find_key_changes(changes, layout))
    edges = key_changes.select(
        insert_position.alias("a"), change_position.alias("b")
    ).join(key_changes.select(change_position.alias("a")), "a", "left_semi")
    chains = (
        key_changes.join(
            connected_components(edges), change_position == F.col("node"), "left"
        )
        .groupBy(F.coalesce("component", change_position).alias("chain"))
        .agg(
            F.min(F.struct("move", "old")).alias("first"),
            F.max(F.struct("move", "new")).alias("last"),
            F.count("*").alias("n_moves"),
        )
    )
    return chains.select(
        hex_text(F.col("first.move")[layout.lsn]).alias(LSN_TEXT),
        hex_text(F.col("first.move")[layout.seq]).alias(SEQ_TEXT),
        *[F.col("first.old")[name].alias(f"old_{name}") for name in layout.keys],
        *[F.col("last.new")[name].alias(f"new_{name}") for name in layout.keys],
        "n_moves",
        hex_text(F.col("last.move")[layout.lsn]).alias("last_lsn"),
    )


def conflict_groups(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Assign transactions to the same group if they share keys, directly or transitively.

    A group is identified by its first transaction, ``group_lsn``. Each transaction is linked only
    to the first transaction for each of its keys, giving the same components as linking all pairs.
    """
    node = F.col(layout.lsn).alias("node")
    key_transactions = materialize(
        filter_applicable_changes(changes, layout).select(*layout.keys, node).distinct()
    )
    first_transactions = key_transactions.groupBy(*layout.keys).agg(
        F.min("node").alias("opener")
    )
    edges = salted_join(key_transactions, first_transactions, layout.keys, "inner")
    components = connected_components(edges.select("node", "opener").toDF("a", "b"))

    members = materialize(
        key_transactions.select("node")
        .distinct()
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = members.groupBy("component").agg(
        hex_text(F.min("node")).alias("group_lsn"), F.count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"], "inner").select(
        hex_text("node").alias(LSN_TEXT), "group_lsn", "group_size"
    )
