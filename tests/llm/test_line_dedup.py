import random
from collections import Counter, defaultdict

import numpy as np

from rowtide.llm import line_dedup, queries
from rowtide.llm.cuckoo import CuckooFilter
from rowtide.llm.line_dedup import LineIndex, LineDedupConfig, dedup_lines, restore_text
from rowtide.llm.queries_sql import DEDUPLICATED_LINES
from tests.jobs.support import assert_equals_sql
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    random_text,
    write_sample_with_edge_cases,
)

BOILERPLATE = "Subscribe to our newsletter for more of the same"


def reference_dedup(
    indexed_rows: list[tuple], rows: list[tuple], config: LineDedupConfig
) -> Counter:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    docs_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id is not None, doc_id))

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_keys = docs_by_line[normalize(line)]
        return (
            len(normalize(line)) < config.min_length
            or len(doc_keys) < config.min_docs
            or max(doc_keys)[1] == doc_id
        )

    return Counter(
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text in rows
    )


def collect_texts(df) -> Counter:
    return Counter(map(tuple, df.select("doc_id", "text").collect()))


def count_tags(index: LineIndex) -> int:
    serialized = (row.data for row in index.filters.collect())
    filters = [
        CuckooFilter.from_bytes(index.rule.buckets_per_shard, data)
        for data in serialized
    ]
    return sum(np.count_nonzero(shard.buckets) + len(shard.stash) for shard in filters)


def test_query_matches_reference_sql(spark, corpus_dir, tmp_path):
    data_dir, _ = write_sample_with_edge_cases(corpus_dir, tmp_path)
    result = queries.deduplicated_lines(spark, data_dir).toArrow()
    assert_equals_sql(result, DEDUPLICATED_LINES, data_dir)


def test_common_lines_are_removed_and_can_be_restored(monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBES_PER_GROUP", 25)
    variants = [
        BOILERPLATE,
        BOILERPLATE.upper(),
        f" \t{BOILERPLATE}\r",
        f"\n{BOILERPLATE}\nown\n{BOILERPLATE}\n",
    ]
    rows = [
        *((doc_id, variants[doc_id % 4]) for doc_id in range(100)),
        *[(None, BOILERPLATE), (7, BOILERPLATE), (7, BOILERPLATE)],
        *((doc_id, f"{'😀' * 39}\n{'é' * 40}") for doc_id in range(200, 205)),
        *((doc_id, "\n".join(["É" * 40] * 3)) for doc_id in range(300, 304)),
        *EDGE_CASE_DOCS,
    ]
    result_df = dedup_lines(documents(rows))
    assert (
        collect_texts(result_df)
        == reference_dedup(rows, rows, LineDedupConfig())
        != Counter(rows)
    )
    assert collect_texts(result_df.withColumn("text", restore_text())) == Counter(rows)


def test_index_reflects_incremental_inserts_and_deletes(spark, tmp_path):
    rng = random.Random(0)
    line_pool = [random_text(line, 15) for line in range(60)]
    rows = [
        (doc_id, "\n".join(rng.sample(line_pool, 5))) for doc_id in [None, *range(60)]
    ]
    old_rows, new_rows = rows[:15], rows[15:]
    config = LineDedupConfig(min_docs=3, n_shards=2, buckets_per_shard=2)
    initial_index = LineIndex.empty(spark, config).insert(documents(old_rows))
    initial_index.insert(documents(new_rows + old_rows[:5])).save(
        str(tmp_path / "index")
    )
    full_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert full_index.rule.n_shards > initial_index.rule.n_shards
    assert collect_texts(full_index.dedup(documents(rows))) == reference_dedup(
        rows, rows, config
    )

    reverted_index = full_index.delete(documents([*new_rows, *new_rows, (999, "")]))
    assert sorted(reverted_index.counts.collect()) == sorted(
        initial_index.counts.collect()
    )
    assert (
        count_tags(reverted_index)
        == reverted_index.n_common
        == initial_index.n_common
        < full_index.n_common
    )
    assert collect_texts(reverted_index.dedup(documents(old_rows))) == reference_dedup(
        old_rows, old_rows, config
    )
    empty_index = reverted_index.delete(documents(old_rows))
    assert (
        count_tags(empty_index),
        empty_index.counts.count(),
        empty_index.holders.count(),
    ) == (0, 0, 0)


def test_empty_input_returns_no_rows():
    assert dedup_lines(documents([])).collect() == []


def test_overfull_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    keys = np.random.default_rng(0).integers(0, 2**56, 300)
    cuckoo_filter = CuckooFilter.from_bytes(64)
    for key in keys.tolist():
        cuckoo_filter.insert(key)
    cuckoo_filter = CuckooFilter.from_bytes(64, cuckoo_filter.to_bytes())
    assert cuckoo_filter.stash and cuckoo_filter.may_contain(keys).all()
    for key in keys[::2].tolist():
        cuckoo_filter.delete(key)
    assert cuckoo_filter.may_contain(keys).tolist() == [False, True] * 150


def test_cuckoo_filter_has_low_false_positive_rate_at_high_load_factor():
    keys = np.random.default_rng(0).integers(0, 2**56, 203_200)
    cuckoo_filter = CuckooFilter.from_bytes(1_024)
    for key in keys[:3_200].tolist():
        cuckoo_filter.insert(key)
    assert (
        not cuckoo_filter.stash
        and cuckoo_filter.may_contain(keys[3_200:]).mean() < 2e-4
    )
