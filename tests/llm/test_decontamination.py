"""Decontamination tests. All questions are synthetic; none come from a real benchmark."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowtide.llm import decontamination, queries
from rowtide.llm.decontamination import drop_contaminated, detect_contamination
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    collect_retained_rows,
    random_text,
    sample,
    make_df_with_conflicting_columns,
)
from tests.support import explain_plan

pytestmark = pytest.mark.usefixtures("built_in_functions_only")

QUESTION_TEMPLATE = "{0} walks {2} {4} to visit {1}, and then {0} cycles {3} {5}. How far is {6} from home?"
WALK_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Zorbla", "3", "12", "miles", "miles", "Tom"
)
SHORT_QUESTION = "Which river flows through the capital?"
CHINESE_QUESTION = "小明有三个苹果他吃了一个还剩几个"
ITEMS = [
    (1, WALK_QUESTION),
    (1, WALK_QUESTION),
    (2, SHORT_QUESTION),
    (3, random_text("item", 60)),
    (None, CHINESE_QUESTION),
]
ITEMS += [(5, None), (6, ""), (7, "Word"), (8, "1 2 3 4 5 6 7 8 9 10")]

# Maps each text to its expected matches as (item_id, reparameterised) pairs.
CASES = {
    f"{random_text(1, 30)} {WALK_QUESTION} {random_text(2, 30)}": [(1, False)],
    WALK_QUESTION.upper(): [(1, False)],
    WALK_QUESTION.title().replace(" ", " \n "): [(1, False)],
    QUESTION_TEMPLATE.format(
        "Maria", "San Tropo", "4.5", "seven", "km", "km", "Maria"
    ): [(1, True)],
    QUESTION_TEMPLATE.format("Maria", "Paul", "4", "7", "km", "km", "Susan"): [],
    QUESTION_TEMPLATE.format("Maria", "Paul", "4", "7", "km", "hours", "Maria"): [],
    QUESTION_TEMPLATE.format("Maria", "Maria", "4", "7", "km", "km", "Maria"): [],
    QUESTION_TEMPLATE.format("Maria", "5", "Paul", "km", "7", "7", "Maria"): [],
    f"Quiz: {SHORT_QUESTION} {CHINESE_QUESTION}": [(None, False), (2, False)],
    " ".join(random_text("item", 60).split()[20:33]): [(3, False)],
    " ".join(random_text("item", 60).split()[20:32]): [],
    "1 2 3 4 5 6 7 8 9 10": [(8, False)],
    "11 12 13 14 15 16 17 18 19 20": [],
}


def make_benchmark_df(items: list[tuple]):
    return make_df_with_conflicting_columns(
        items, pa.schema({"item_id": pa.int64(), "text": pa.string()})
    )


def test_detects_verbatim_and_consistently_reparameterised_items():
    result_df = detect_contamination(
        documents(enumerate(CASES)), make_benchmark_df(ITEMS)
    )
    rows = result_df.orderBy("doc_id").collect()
    actual = [
        [(item.item_id, item.reparameterised) for item in row["items"]] for row in rows
    ]
    assert dict(zip(CASES, actual)) == CASES
    assert [row.contaminated for row in rows] == list(map(bool, CASES.values()))


def test_drop_contaminated_filters_per_row_with_broadcast_disabled(
    monkeypatch, configure
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ENTRIES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    variants = [
        QUESTION_TEMPLATE.format("Lisa", "Juan", n, n + 1, "ft", "ft", "Lisa")
        for n in range(99)
    ]
    contaminated = [
        (9_100, WALK_QUESTION),
        (None, WALK_QUESTION),
        (None, WALK_QUESTION),
        (1, " ".join(variants)),
    ]
    contaminated.append((2, f"{random_text('long', 50_000)} {SHORT_QUESTION}"))
    retained = collect_retained_rows(
        drop_contaminated(
            documents(EDGE_CASE_DOCS + contaminated), make_benchmark_df(ITEMS)
        )
    )
    assert Counter(retained) == Counter(EDGE_CASE_DOCS)


def test_skewed_item_is_salted_and_detected(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = F.when(F.col("id") % 3 == 0, SHORT_QUESTION).otherwise(
        "Nothing is asked here."
    )
    docs_df = spark.range(9_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    result_df = detect_contamination(
        docs_df, make_benchmark_df([(1, SHORT_QUESTION), (2, SHORT_QUESTION)])
    )
    actual = {
        row.doc_id: [item.item_id for item in row["items"]]
        for row in result_df.collect()
    }
    assert actual == {doc_id: [] if doc_id % 3 else [1, 2] for doc_id in range(9_000)}
    assert "_salt" in explain_plan(result_df)


def test_query_flags_documents_with_13_gram_overlap(spark, corpus_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for (text,) in sample(corpus_dir, "benchmark", "text"))
    )
    docs = sample(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in docs
    ]
    actual = queries.benchmark_leaks(spark, corpus_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected) and any(
        dict(expected).values()
    )


def test_empty_tables():
    assert detect_contamination(documents([]), make_benchmark_df(ITEMS)).collect() == []
    assert collect_retained_rows(
        drop_contaminated(documents([(1, WALK_QUESTION)]), make_benchmark_df([]))
    ) == [(1, WALK_QUESTION)]
