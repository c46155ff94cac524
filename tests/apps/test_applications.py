import logging

import pytest

from rowtide.apps import fan_out, load
from rowtide.layout import DELETE, INSERT
from tests.support import (
    ROW_SCHEMA,
    collect_by_key,
    change,
    write_parquet_atomically,
    make_table_df,
)

CAPTURE_SCHEMA = (
    f"`__$start_lsn` binary, `__$seqval` binary, `__$operation` int, {ROW_SCHEMA}"
)
LOG = [
    change(1, 1, INSERT, 1, "early"),
    change(2, 1, INSERT, 2, "short-lived"),
    change(2, 2, DELETE, 2),
    change(2, 3, DELETE, 3),
    change(3, 1, INSERT, 3, "reborn"),
]


@pytest.mark.parametrize("keys", [[1, 2, 1], [1, None]], ids=["repeated", "null"])
def test_initial_load_rejects_duplicate_or_null_keys(spark, tmp_path, warehouse, keys):
    extract = write_parquet_atomically(
        tmp_path / "extract", [(k, "loaded") for k in keys], ROW_SCHEMA
    )
    args = [f"warehouse={warehouse.root}", f"path={extract}", "keys=k", "table=rows"]
    with pytest.raises(ValueError, match="unique and whole"):
        load.load_table(spark, args)
    assert not warehouse.keyed_table("rows").exists


@pytest.mark.parametrize(
    "source", ["customer_changes", "shop.cdc.DBO_Customer_CT", "customer"]
)
def test_fan_out_derives_target_names_from_source(source):
    assert fan_out.get_target_table_names(source) == [
        "customer",
        "customer_person",
        "customer_addr",
    ]


def test_fan_out_applies_upserts_then_deletes_to_all_targets(tmp_path, warehouse):
    write_parquet_atomically(tmp_path / "customer_changes.parquet", LOG)
    tables = [
        warehouse.keyed_table(name).create(make_table_df({}).schema, ["k"])
        for name in fan_out.get_target_table_names("customer_changes")
    ]
    fan_out.main([f"path={tmp_path}", f"warehouse={warehouse.root}", "once=true"])
    assert [collect_by_key(table.read()) for table in tables] == [{1: "early"}] * 3
