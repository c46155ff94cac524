from dataclasses import replace

import pytest

from rowtide.layout import DELETE, INSERT
from rowtide.sources import FixedEnds, SourceSpec, TableSource
from rowtide.streaming.succession import ChangeTable, switch_change_table
from tests.support import LAYOUT, as_multiset, change, make_df, lsn_text

LOG = [
    change(1, 1, INSERT, 1, "a"),
    change(3, 1, INSERT, 2, "b"),
    change(4, 1, DELETE, 8),
]


def make_change_table(version: int, df) -> ChangeTable:
    source = TableSource(
        f"log_{version}", SourceSpec(batch_rule=FixedEnds([])), lambda: df
    )
    return ChangeTable(source, LAYOUT, version)


@pytest.fixture
def replica(warehouse):
    initial_df = make_df(
        [(8, "x", 1), (9, "y", 1)], "k bigint, v string, schema_version int"
    )
    return warehouse.keyed_table("rows").create(initial_df, ["k"])


def test_schema_evolution_adds_new_column_and_retains_dropped_column(
    warehouse, replica
):
    old_table = make_change_table(1, make_df(LOG[:2]))
    new_table = make_change_table(2, make_df(LOG).withColumnRenamed("v", "w"))
    for _ in ("start", "restart"):
        switch_change_table(
            warehouse, replica, old_table, new_table, lsn_text(2)
        ).catch_up()
        assert as_multiset(replica.read()) == as_multiset(
            [(1, "a", 1, None), (2, None, 2, "b"), (9, "y", 1, None)]
        )
    assert warehouse.report("schema_change").read() == {
        "added": ["w"],
        "dropped": ["v"],
    }


def test_switch_rejects_changed_key_columns(warehouse, replica):
    old_table = make_change_table(1, make_df(LOG))
    rekeyed_table = old_table._replace(layout=replace(LAYOUT, keys=("k", "v")))
    for new_table in (rekeyed_table, make_change_table(2, make_df(LOG).drop("k"))):
        with pytest.raises(ValueError, match="changes the key"):
            switch_change_table(warehouse, replica, old_table, new_table, lsn_text(2))
    assert replica.offset is None
