"""Tests for the final table state after sequences of inserts, updates and deletes.

Each statement is written as an operation (I, U or D) followed by a key. The expected result maps
each remaining key to the 1-based index of the statement that wrote its current row image.
"""

import pytest

from rowtide import apply_changes
from rowtide.layout import AFTER_UPDATE, BEFORE_UPDATE, DELETE, INSERT
from rowtide.sources import EqualShares, SourceSpec, TableSource
from rowtide.streaming import ChangeStream, ReplicaSink
from rowtide.tables import Warehouse
from tests.support import LAYOUT, collect_by_key, change, make_df, make_table_df

SEQUENCES = {
    "Ia": {"a": 1},
    "Ua": {"a": 1},
    "Da": {},
    "Ia Ua": {"a": 2},
    "Ia Da": {},
    "Ia Ua Da": {},
    "Ia Da Ia": {"a": 3},
    "Ia Da Ia Ua": {"a": 4},
    "Ia Ua Da Ia": {"a": 4},
    "Ia Ua Da Ia Ua": {"a": 5},
    "Ia Ua Ua Ua Ua Ua": {"a": 6},
    "Db Ia Ua": {"a": 3},
    "Ia Ib Ua Da": {"b": 2},
    "Ia Ib Ua Ub Da": {"b": 4},
    "Ia Ib Ua Ub Da Ub": {"b": 6},
    "Ia Ua Da Ib Ub Db": {},
    "Ia Da Ia Ib Db Ib": {"a": 3, "b": 6},
    "Ia Ib Da Db Ia Ib": {"a": 5, "b": 6},
    "Ia Ib Da Db Ia Ib Ua Ub": {"a": 7, "b": 8},
    "Ia Ib Ic Ua Ub Uc Da Db Dc": {},
    "Ia Ib Ic Id": {"a": 1, "b": 2, "c": 3, "d": 4},
    "Ia Ib Ic Id Da Db Dc Dd": {},
    "Ia Ib Ic Id Ua Ub Uc Ud": {"a": 5, "b": 6, "c": 7, "d": 8},
    "Ia Ib Ic Id Da Db Dc Dd Ia Ib Ic Id Ua Ub Uc Ud": {
        "a": 13,
        "b": 14,
        "c": 15,
        "d": 16,
    },
    "Ia Ib Ic Id Ua Ub Uc Ud Da Db Dc Dd Ia Ib Ic Id Ua Ub Uc Ud": {
        "a": 17,
        "b": 18,
        "c": 19,
        "d": 20,
    },
}
KEYS = {
    sequence: {
        letter: 10 * sequence_index + key_index
        for key_index, letter in enumerate("abcd")
    }
    for sequence_index, sequence in enumerate(SEQUENCES)
}
STATEMENT_OP_CODES = {"I": [INSERT], "U": [BEFORE_UPDATE, AFTER_UPDATE], "D": [DELETE]}

# Predicates that decide whether to commit between two consecutive statements.
COMMIT_STRATEGIES = {
    "at the end": lambda previous, statement: False,
    "after each kind of statement": lambda previous, statement: previous[0]
    != statement[0],
    "after each statement": lambda previous, statement: True,
}


def generate_log(sequence: str, should_commit):
    statements = sequence.split()
    transaction = 1
    seq = 0
    for statement_no, statement in enumerate(statements, 1):
        if statement_no > 1 and should_commit(statements[statement_no - 2], statement):
            transaction, seq = transaction + 1, 0
        seq += 1
        for op in STATEMENT_OP_CODES[statement[0]]:
            image = "old" if op in (DELETE, BEFORE_UPDATE) else str(statement_no)
            yield change(transaction, seq, op, KEYS[sequence][statement[1]], image)


@pytest.fixture(scope="module", params=COMMIT_STRATEGIES)
def tables(request, spark):
    """Batch-apply all sequences to an empty table and stream them into a preloaded replica."""
    log_df = make_df(
        row
        for sequence in SEQUENCES
        for row in generate_log(sequence, COMMIT_STRATEGIES[request.param])
    )
    warehouse = Warehouse(spark)
    initial_df = make_table_df(
        dict.fromkeys((k for (k,) in log_df.select("k").collect()), "loaded")
    )
    replica = warehouse.keyed_table("replica").create(initial_df, LAYOUT.keys)
    source = TableSource("log", SourceSpec(batch_rule=EqualShares(4)), lambda: log_df)
    sink = ReplicaSink([replica], LAYOUT, warehouse.quarantine("replica"))
    ChangeStream(source, sink, warehouse, app_name="app").catch_up()
    return collect_by_key(
        apply_changes(make_table_df({}), log_df, LAYOUT)
    ), collect_by_key(replica.read())


@pytest.mark.parametrize("sequence", SEQUENCES)
def test_sequence_produces_expected_final_state(tables, sequence):
    for table in tables:
        actual = {
            letter: int(table[k]) for letter, k in KEYS[sequence].items() if k in table
        }
        assert actual == SEQUENCES[sequence]
