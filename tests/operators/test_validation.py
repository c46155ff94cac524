import pytest
from pyspark.sql import functions as F

from rowtide.layout import BEFORE_UPDATE, INSERT
from rowtide.operators.validation import TargetRules, problem_report, validate
from tests.support import LAYOUT, as_multiset, change, make_df

RULES = TargetRules(columns=("k", "v"), required=("v",), max_lengths={"v": 3})


def validate_log(log):
    null_columns = dict.fromkeys([LAYOUT.mask, *LAYOUT.unused], F.lit(None))
    return validate(make_df(log).withColumns(null_columns), LAYOUT, RULES)


def test_empty_string_is_not_null_and_max_length_counts_code_points():
    texts = ["", "äöü", "\U0001f600" * 3, "abc ", "abé"]
    valid_df, rejected_df = validate_log(
        [change(1, seq, INSERT, 1, text) for seq, text in enumerate(texts)]
    )
    assert [row.v for row in valid_df.collect()] == texts[:3]
    assert [row.v for row in rejected_df.collect()] == texts[3:]


def test_each_violation_is_reported_once_with_duplicate_count():
    _, rejected_df = validate_log(
        [*[change(1, 1, 9, None)] * 2, change(2, 1, BEFORE_UPDATE, 1, "long")]
    )
    assert as_multiset(
        problem_report(rejected_df, LAYOUT).drop("strlsn", "seq_text")
    ) == as_multiset(
        [
            (9, "op_code", "unknown_op", 2),
            (9, "k", "null_key", 2),
            (9, "v", "null_required", 2),
            (BEFORE_UPDATE, "v", "too_long", 1),
        ]
    )


def test_validate_raises_on_missing_columns():
    with pytest.raises(ValueError, match="update_mask, end_lsn, command_id, v$"):
        validate(make_df([]).drop("v"), LAYOUT, RULES)
