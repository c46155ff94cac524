import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rowtide.llm import queries
from rowtide.llm.hamming import (
    ProbePlan,
    to_bit_matrix,
    find_optimal_radii,
    partition_bits_by_correlation,
    find_hamming_edges,
)
from rowtide.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from rowtide.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    collect_retained_rows,
    random_text,
    write_sample_with_edge_cases,
    split_words,
)
from tests.support import merge_overlapping_sets, explain_plan


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def pairs_within_distance(values, distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_groups(rows: list[tuple]) -> list[tuple]:
    """Return each row's doc_id, fingerprint and the minimum doc_id in its near-duplicate group."""
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = merge_overlapping_sets(
        pairs_within_distance({value for _, value in fingerprints}, 4)
    )
    group_by_fingerprint = {value: group for group in groups for value in group}

    def get_min_doc_id(value: int) -> int | None:
        ids = (
            i
            for i, other in fingerprints
            if other in group_by_fingerprint.get(value, [value]) and i is not None
        )
        return min(ids, default=None)

    return [(doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints]


def make_clustered_fingerprints(
    n_clusters: int, n_per_cluster: int, n_variable_bits: int
) -> np.ndarray:
    """Generate distinct fingerprints by flipping up to seven variable bits of a cluster center."""
    rng, values = random.Random(0), set()
    for _ in range(n_clusters):
        center, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), n_variable_bits
        )
        flips = (
            rng.sample(variable_bits, rng.randint(0, 7)) for _ in range(n_per_cluster)
        )
        values |= {center ^ sum(1 << bit for bit in bits) for bits in flips}
    return np.array(list(values), np.uint64).view(np.int64)


def make_near_duplicate(text: str, step: int) -> str:
    return " ".join([*text.split()[4 * step :], random_text(step, 2)])


def test_query_matches_all_pairs_comparison(spark, corpus_dir, tmp_path):
    data_dir, rows = write_sample_with_edge_cases(corpus_dir, tmp_path)
    result_df = queries.near_duplicates(spark, data_dir)
    assert result_df.columns == ["doc_id", "fingerprint", "component_id"]
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in reference_groups(rows)
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_groups_are_transitive_and_include_edge_case_rows():
    chain = [
        (100 - step, make_near_duplicate(random_text("chain", 1_500), step))
        for step in range(40)
    ]
    duplicates = [
        (doc_id, random_text("copy", 30)) for doc_id in [None, *range(200, 260)]
    ]
    rows = chain + duplicates + EDGE_CASE_DOCS
    expected = reference_groups(rows)
    actual = find_near_duplicate_groups(documents(rows)).collect()
    assert Counter(
        (i, value % 2**64, min_id) for i, value, min_id in actual
    ) == Counter(expected)

    fingerprint_by_id = {doc_id: value for doc_id, value, _ in expected}
    assert any(
        (value ^ fingerprint_by_id[min_id]).bit_count() > 4
        for _, value, min_id in expected[:40]
    )
    retained = collect_retained_rows(drop_near_duplicates(documents(rows)))
    expected_id_counts = Counter({min_id for _, _, min_id in expected}) + Counter(
        [9_100]
    )
    assert Counter(doc_id for doc_id, _ in retained) == expected_id_counts
    assert set(retained) <= set(rows) and len(set(retained)) == len(retained)


def test_drop_near_duplicates_shuffles_text_once_after_map_side_dedup(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = explain_plan(drop_near_duplicates(materialize(documents(EDGE_CASE_DOCS))))
    assert len(re.findall(r"\) Exchange\nInput .*\b(?:text|row)#", plan)) == 1
    assert "row_number(), 1, Partial" in plan


def test_empty_input_returns_no_groups():
    assert find_near_duplicate_groups(documents([])).collect() == []


@pytest.mark.parametrize(
    ("distance", "n_parts", "tile_size"), [(4, 3, 20), (2, 2, 999), (1, 4, 5)]
)
def test_hamming_edges_match_all_pairs_connected_components(
    spark, distance, n_parts, tile_size
):
    values = np.union1d(
        make_clustered_fingerprints(40, 12, 64), make_clustered_fingerprints(2, 400, 24)
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    edges = list(
        map(
            tuple,
            find_hamming_edges(fingerprints_df, distance, n_parts, tile_size).collect(),
        )
    )
    expected = merge_overlapping_sets(pairs_within_distance(values.tolist(), distance))
    assert sorted(map(sorted, merge_overlapping_sets(edges))) == sorted(
        map(sorted, expected)
    )
    assert len(edges) < 4 * len(values)


def test_radii_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((200, 3, 4)).cumsum(axis=2)
    feasible_radii = [
        radii for radii in product(range(-1, 3), repeat=3) if sum(radii) == 4 - 3 + 1
    ]
    for row_costs, actual in zip(costs, find_optimal_radii(costs, 4)):
        expected = min(
            feasible_radii,
            key=lambda radii: row_costs[range(3), np.add(radii, 1)].sum(),
        )
        assert tuple(actual) == expected


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (5_000, 64))
    bits[:, [17, 40]], bits[:, 63] = bits[:, [3]], 1 - bits[:, 3]
    parts = partition_bits_by_correlation(bits.T @ bits / len(bits), 3)
    assert sorted(np.concatenate(parts)) == list(range(64))
    assert any({3, 17, 40, 63} <= set(part) for part in parts)


def test_skewed_bit_partition_is_not_probed(spark):
    values = np.random.default_rng(0).integers(0, 2**62, 40_000)
    values = values >> 22 << 22 | values % 2 * (2**22 - 1)
    plan = ProbePlan.fit(spark.createDataFrame(pa.table({"fingerprint": values})), 4, 3)
    skewed_part = next(
        n for n, part in enumerate(plan.parts) if set(part) == set(range(22))
    )
    assert to_bit_matrix(values)[:, plan.parts[skewed_part]].std(axis=1).max() == 0
    assert (find_optimal_radii(plan.costs(values), 4)[:, skewed_part] == -1).all()
