import pytest

from rowtide.plans.batches import BudgetPolicy
from rowtide.plans.consumers import low_watermark, next_offsets
from rowtide.tables.offsets import SCHEMA
from tests.support import make_df, lsn, lsn_text

SIZES = {10: 3, 20: 2, 30: 2, 40: 9, 0xAB: 1}
STORED_OFFSETS = {
    "new": None,
    "malformed": "0x10",
    "at 10": lsn_text(10),
    "between": lsn_text(35),
    "done": "0x" + "AB".rjust(20, "0"),
}
UNAFFECTED_BY_POLICY = {
    "new": (lsn_text(10), 3, "first"),
    "malformed": (lsn_text(10), 3, "first"),
    "done": (lsn_text(0xAB), 0, "caught_up"),
}


@pytest.fixture
def offsets():
    rows = [(app_name, "log", offset) for app_name, offset in STORED_OFFSETS.items()]
    return make_df([*rows, ("other table", "LOG", lsn_text(1))], SCHEMA)


@pytest.mark.parametrize(
    ("policy", "recount_last", "at_10", "between"),
    [
        (BudgetPolicy.STRICT, False, (30, 4, "advanced"), (35, 0, "stalled")),
        (BudgetPolicy.STRICT, True, (20, 2, "advanced"), (35, 0, "stalled")),
        (BudgetPolicy.RANKED, False, (40, 13, "advanced"), (40, 9, "advanced")),
    ],
)
def test_next_offsets_with_five_row_budget(
    offsets, policy, recount_last, at_10, between
):
    sizes_df = make_df(
        [(lsn(offset), size) for offset, size in SIZES.items()],
        "offset binary, n_rows bigint",
    )
    result_df = next_offsets(
        offsets, {"log": sizes_df}, [5], policy, recount_last=recount_last
    )
    assert {row.app_name: row[3:] for row in result_df.collect()} == {
        **UNAFFECTED_BY_POLICY,
        "at 10": (lsn_text(at_10[0]), *at_10[1:]),
        "between": (lsn_text(between[0]), *between[1:]),
    }


def test_low_watermark_ignores_malformed_offsets_and_other_tables(offsets):
    assert low_watermark(offsets, "log") == lsn(10)
    assert low_watermark(offsets, "unknown") is None
