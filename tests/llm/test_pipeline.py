import pyarrow as pa
import pyarrow.compute as pc
import pytest

import corpus_pipeline
from rowtide.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCS,
    documents,
    write_tables,
    random_text,
    table,
)
from tests.support import as_multiset

BOILERPLATE = "Subscribe to our newsletter for more of the same"
BENCHMARK_ITEM = random_text("item", 30)


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path, benchmark=pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]})
    )


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, data_dir):
    clean = {n: random_text(n, 60) for n in range(20)}
    with_boilerplate = {
        n: f"{BOILERPLATE}\n{random_text(n, 60)}" for n in range(20, 25)
    }
    near_duplicates = {
        30: random_text("copy", 2_000),
        31: f"{random_text('copy', 2_000)} more",
    }
    # One deliberately low-quality document and one contaminated with a benchmark item.
    bad_docs = {
        40: random_text(40, 60).replace(" ", "### "),
        41: f"{random_text(41, 40)} {BENCHMARK_ITEM}",
    }
    docs_df = documents(
        [
            *(clean | with_boilerplate | near_duplicates | bad_docs).items(),
            *EDGE_CASE_DOCS,
        ]
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(
            dict(row[:2] for row in docs_df.filter("doc_id BETWEEN 0 AND 99").collect())
        )

    expected = clean | with_boilerplate | near_duplicates | {41: bad_docs[41]}
    assert stage_outputs[0] == expected
    expected |= {n: random_text(n, 60) for n in range(20, 24)}
    assert stage_outputs[1] == expected
    assert stage_outputs[2] == {n: text for n, text in expected.items() if n != 31}
    assert stage_outputs[3] == {
        n: text for n, text in expected.items() if n not in (31, 41)
    }
    first_chunks_df = (
        corpus_pipeline.pack(spark, docs_df, data_dir)
        .filter("piece = 0")
        .select("doc_id")
    )
    assert as_multiset(first_chunks_df) == as_multiset(docs_df.select("doc_id"))


def test_line_removal_updates_n_chars(spark, data_dir):
    arrow_table = table(
        ((n, f"{BOILERPLATE}\nown {n}") for n in range(5)), DOCUMENT_SCHEMA
    )
    docs_df = spark.createDataFrame(
        arrow_table.append_column("n_chars", pc.utf8_length(arrow_table["text"]))
    )
    result_df = corpus_pipeline.remove_common_lines(spark, docs_df, data_dir).orderBy(
        "doc_id"
    )
    assert result_df.dtypes == docs_df.dtypes
    assert [row.n_chars for row in result_df.collect()] == [
        5,
        5,
        5,
        5,
        len(BOILERPLATE) + 6,
    ]


def test_empty_corpus_returns_no_chunks(spark, data_dir, tmp_path):
    write_tables(tmp_path, documents=table([], DOCUMENT_SCHEMA))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
