import random
from collections import defaultdict
from itertools import pairwise

import pytest

from rowtide.layout import AFTER_UPDATE, DELETE, INSERT
from rowtide.operators.components import connected_components
from rowtide.operators.lineage import find_key_change_chains
from tests.support import (
    LAYOUT,
    as_multiset,
    change,
    make_df,
    merge_overlapping_sets,
    lsn_text,
)

rng = random.Random(0)
CHAIN = list(pairwise(rng.sample(range(1000), 1000)))
STAR = [(2000, leaf) for leaf in range(2001, 2300)]
SPARSE = [(rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(300)]


@pytest.mark.parametrize("edges_per_batch", ["1", "10000"])
@pytest.mark.parametrize(
    "edges", [[], [(1, 1)], CHAIN + STAR * 2 + SPARSE], ids=["empty", "loop", "mixed"]
)
def test_connected_components_match_sequential_reference(
    configure, edges, edges_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch})
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_df(edges, "a int, b int")
    ).collect():
        nodes_by_component[component].append(node)
    expected = merge_overlapping_sets(edge for edge in edges if edge[0] != edge[1])
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def move(transaction: int, old_key: int | None, new_key: int):
    return [
        change(transaction, 1, DELETE, old_key),
        change(transaction, 1, INSERT, new_key),
    ]


def test_key_change_chains_span_updates_and_end_at_unpaired_inserts_and_deletes():
    cyclic_chain = [
        *move(1, 1, 2),
        change(2, 1, AFTER_UPDATE, 2),
        *move(3, 2, 3) * 2,
        *move(4, 3, 1),
    ]
    broken_chain = [*move(5, 10, 11), change(6, 1, INSERT, 11), *move(7, 11, 12)]
    ignored_changes = [*move(8, 20, 20), *move(9, None, 21)]
    long_chain = [row for step in range(100, 300) for row in move(step, step, step + 1)]
    chains_df = find_key_change_chains(
        make_df(cyclic_chain + broken_chain + ignored_changes + long_chain), LAYOUT
    )
    assert as_multiset(chains_df.drop("seq_text")) == as_multiset(
        [
            (lsn_text(1), 1, 1, 3, lsn_text(4)),
            (lsn_text(5), 10, 11, 1, lsn_text(5)),
            (lsn_text(7), 11, 12, 1, lsn_text(7)),
            (lsn_text(100), 100, 300, 200, lsn_text(299)),
        ]
    )
