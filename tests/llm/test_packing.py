import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from rowtide.llm import queries
from rowtide.llm.packing import PackingConfig, assemble_sequences, pack_documents
from rowtide.llm.packing_plan import Placement, build_linear_groups, plan_placements
from rowtide.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    reference_encode,
    random_text,
    write_sample_with_edge_cases,
)


def count_valid_sequences(positions: list[tuple[int, int, int]], capacity: int) -> int:
    """Count sequences in (sequence_id, offset, length) tuples, asserting no gaps or overflow."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(positions):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        *starts, end = accumulate((length for _, length in chunks), initial=0)
        assert [offset for offset, _ in chunks] == starts and end <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


def expand_placements(placements: list[Placement]) -> list[tuple[int, int, int]]:
    return [
        (p.first_sequence + sequence, p.offset + slot * p.length, p.length)
        for p in placements
        for sequence, slot in (
            divmod(n, p.per_sequence) for n in range(p.end_rank - p.first_rank)
        )
    ]


def reference_chunks(rows: list[tuple], capacity: int) -> Counter:
    encoded = reference_encode(PACKING_TOKENIZER, 0, [text for _, text in rows])
    return Counter(
        (
            doc_id,
            start // capacity,
            start,
            len(chunk),
            zlib.crc32(np.array(chunk, "<u4")),
        )
        for (doc_id, _), token_ids in zip(rows, encoded)
        for start in range(0, len(token_ids), capacity)
        if (chunk := token_ids[start : start + capacity])
    )


def test_query_packs_all_chunks_with_high_utilization(spark, corpus_dir, tmp_path):
    data_dir, rows = write_sample_with_edge_cases(corpus_dir, tmp_path)
    result_df = queries.packed_pieces(spark, data_dir)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
        "sequence_id:bigint,offset:bigint>"
    )
    chunks = result_df.collect()
    assert Counter(row[:5] for row in chunks) == reference_chunks(rows, 2048)
    n_sequences = count_valid_sequences(
        [(r.sequence_id, r.offset, r.length) for r in chunks], 2048
    )
    assert n_sequences <= 1.01 * sum(row.length for row in chunks) / 2048 + 1


def test_sequences_preserve_token_ids_for_edge_cases_and_duplicates():
    rows = [
        *EDGE_CASE_DOCS,
        *((doc_id % 150, random_text("copy", 9)) for doc_id in range(200)),
    ]
    packed_df = pack_documents(
        documents(rows),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        0,
        PackingConfig(256),
    )
    chunks = packed_df.collect()
    assert Counter((*row[:4], row.ids_crc32) for row in chunks) == reference_chunks(
        rows, 256
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    positions = [(row.sequence_id, row.offset, row.length) for row in chunks]
    assert len(sequences) == count_valid_sequences(positions, 256)
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :][: 4 * chunk.length] == chunk.ids
        assert (chunk.offset, chunk.doc_id) in zip(sequence.offsets, sequence.doc_ids)


def test_empty_input_returns_no_sequences():
    assert (
        pack_documents(
            documents([]), resolve_tokenizer_path(PACKING_TOKENIZER), 0
        ).collect()
        == []
    )


def test_linear_groups_have_equal_size_and_are_keyed_by_max_length():
    assert build_linear_groups({9: 1, 8: 4, 7: 2, 5: 2}, 3) == {
        9: {9: 1, 8: 2},
        8: {8: 2, 7: 1},
        7: {7: 1, 5: 2},
    }


def test_bin_configurations_are_optimal_on_best_fit_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1_200}
    planned, greedy = (
        expand_placements(plan_placements(histogram, 100, 5, small_share))
        for small_share in (0.2, 1)
    )
    assert (
        count_valid_sequences(planned, 100),
        count_valid_sequences(greedy, 100),
    ) == (900, 1_100)


@pytest.mark.parametrize("seed", range(25))
def test_plan_places_all_chunks_of_random_histogram(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 100, 500])
    histogram = {rng.randint(1, capacity): rng.choice([1, 3, 200]) for _ in range(80)}
    plan = plan_placements(
        histogram, capacity, rng.choice([1, 8, 64]), rng.choice([0, 0.1, 0.3])
    )
    positions = expand_placements(plan)
    assert (
        count_valid_sequences(positions, capacity)
        and Counter(n for _, _, n in positions) == histogram
    )


def test_plan_for_trillion_chunks_is_compact_with_high_utilization():
    rng, config = random.Random(0), PackingConfig()
    histogram = {
        n: int(10**12 / (n + 300) * rng.uniform(0.5, 1)) for n in range(1, 2049)
    }
    plan = plan_placements(
        histogram, config.capacity, config.n_groups, config.small_share
    )
    ends = (
        p.first_sequence + (p.end_rank - p.first_rank) // p.per_sequence for p in plan
    )
    n_sequences = max(ends)
    assert len(plan) < 20_000
    assert n_sequences < 1.002 * sum(n * count for n, count in histogram.items()) / 2048
