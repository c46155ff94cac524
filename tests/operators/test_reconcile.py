from pyspark.sql import functions as F

from rowtide import apply_changes
from rowtide.operators import reconcile
from tests.support import (
    LAYOUT,
    as_multiset,
    collect_by_key,
    make_df,
    lsn,
    make_table_df,
)

SOURCE = {1: "same", 2: None, 3: "case", 4: "space", 5: "", 6: "caf\u00e9", 7: None}
TARGET = {
    1: "same",
    2: None,
    3: "Case",
    4: "space ",
    5: None,
    6: "cafe\u0301",
    8: None,
    9: "x",
}


def test_find_mismatches_uses_exact_comparison():
    source_df = make_table_df(SOURCE)
    mismatches_df = reconcile.find_mismatches(source_df, make_table_df(TARGET), ["k"])
    changed = [(k, "changed", "v") for k in (3, 4, 5, 6)]
    unmatched = [(7, "missing", None), (8, "extra", None), (9, "extra", None)]
    assert as_multiset(mismatches_df) == as_multiset(changed + unmatched)
    assert reconcile.verdict(source_df, mismatches_df) == (7, 8, 7, False)


def test_identical_tables_pass_reconciliation():
    source_df = make_table_df(SOURCE)
    assert reconcile.verdict(
        source_df, reconcile.find_mismatches(source_df, source_df, ["k"])
    ) == (7, 7, 0, True)


def test_cell_differences_include_source_and_target_values():
    diff_df = reconcile.cell_differences(
        make_table_df(SOURCE), make_table_df(TARGET), ["k"]
    )
    assert as_multiset(diff_df) == as_multiset(
        (k, "v", SOURCE[k], TARGET[k]) for k in (3, 4, 5, 6)
    )


def test_repair_changes_sync_target_with_source():
    target_df = make_table_df(TARGET)
    repairs_df = reconcile.generate_repair_changes(
        make_table_df(SOURCE), target_df, LAYOUT
    )
    log_df = repairs_df.withColumns(
        {LAYOUT.lsn: F.lit(lsn(1)), LAYOUT.seq: F.lit(lsn(1))}
    )
    assert repairs_df.count() == 7
    assert collect_by_key(apply_changes(target_df, log_df, LAYOUT)) == SOURCE


def test_checksums_detect_values_swapped_between_columns_or_rows():
    schema = "slice int, k int, a int, b int"
    source_df = make_df(
        [(1, 1, 5, None), (2, 1, 5, 6), (2, 2, 7, 8), (3, 1, 0, None)], schema
    )
    target_df = make_df(
        [(1, 1, None, 5), (2, 1, 7, 8), (2, 2, 5, 6), (3, 1, 0, None)], schema
    )
    assert as_multiset(
        reconcile.find_mismatched_slices(source_df, target_df, "slice")
    ) == as_multiset([(1, 1, 1), (2, 2, 2)])
