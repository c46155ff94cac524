import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.llm import queries, sketches
from rowtide.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_text_metrics,
    sketch_signals,
)
from rowtide.llm.queries_sql import BASE_QUALITY
from tests.jobs.support import assert_equals_sql
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    documents,
    write_tables,
    collect_retained_rows,
    random_text,
    sample,
    table,
    split_words,
)
from tests.support import make_df

pytestmark = pytest.mark.usefixtures("built_in_functions_only")


def symbol_heavy_text(seed: object) -> str:
    return random_text(seed, 60).replace(" ", " $", 30)


CLEAN_DOCS = [(doc_id, random_text(doc_id, 60), "en", "news") for doc_id in range(300)]


def test_query_matches_reference_sql_metrics_and_quality_labels(
    spark, corpus_dir, tmp_path
):
    rng = random.Random(0)
    repetitive = [" ".join(rng.choices("ab", k=n_words)) for n_words in range(5, 60)]
    boundary_texts = [
        f"{random_text(0, 15)} {random_text(1, n_filler_words)} {random_text(0, 15)}"
        for n_filler_words in (69, 70)
    ]
    synthetic_rows = enumerate(
        [*EDGE_CASE_TEXTS, *repetitive, *boundary_texts, "a\n \n \na\na \na"], 10**9
    )
    rows = [*sample(corpus_dir, "documents", *DOCUMENT_SCHEMA.names), *synthetic_rows]
    data_dir = write_tables(tmp_path, documents=table(rows, DOCUMENT_SCHEMA))
    result = queries.quality_verdicts(spark, data_dir).toArrow()
    assert_equals_sql(result.select(range(7)), BASE_QUALITY, data_dir)

    actual = result.to_pylist()
    labels = dict(sample(corpus_dir, "labels", "doc_id", "quality"))
    assert not any(row["kept"] for row in actual if row["base_failed"])
    confusion_matrix = Counter(
        (labels.get(r["doc_id"]), r["kept"]) for r in actual if not r["base_failed"]
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )


def test_outlier_thresholds_fall_back_from_source_to_language_to_corpus():
    formula_docs = [
        (doc_id, symbol_heavy_text(doc_id), "en", "maths") for doc_id in range(300, 360)
    ]
    formula_docs += [
        (doc_id, symbol_heavy_text(doc_id), None, str(doc_id))
        for doc_id in range(400, 455)
    ]
    german_docs = [
        (doc_id, random_text(doc_id, 60), "de", "news") for doc_id in range(500, 700)
    ]
    groups = [
        ("en", "maths"),
        (None, None),
        ("en", "news"),
        ("en", "rare"),
        ("xx", "maths"),
    ]
    probe_docs = [
        (-1 - n, symbol_heavy_text("probe"), *group) for n, group in enumerate(groups)
    ]
    result_df = evaluate_quality(
        documents(CLEAN_DOCS + formula_docs + german_docs + probe_docs)
    )
    rejected = {
        row.doc_id: row.failed_signals for row in result_df.filter("NOT kept").collect()
    }
    assert rejected == {-3: ["symbols"], -4: ["symbols"], -5: ["symbols"]}


def test_historical_sketches_flag_entirely_low_quality_batch():
    text = random_text("junk", 60)
    # One deliberately low-quality text per signal.
    texts_by_signal = {
        "symbols": symbol_heavy_text("junk"),
        "capitals": text.upper(),
        "digits": " ".join(map(str, range(10_000, 10_060))),
        "word_length": " ".join(word * 4 for word in text.split()),
        "echoes": " ".join(word for word in text.split() for _ in range(3)),
        "repeated_lines": "".join(
            f"{random_text(n, 6)}\nread more\nshare this\n" for n in range(20)
        ),
    }
    batch_df = documents(
        (n, text, "en", "news") for n, text in enumerate(texts_by_signal.values())
    )
    historical_sketches = sketch_signals(compute_text_metrics(documents(CLEAN_DOCS)))
    actual = (
        evaluate_quality(batch_df, earlier=historical_sketches)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_signals for row in actual] == [
        [name] for name in texts_by_signal
    ]


def test_drop_low_quality_filters_per_row():
    rows = [
        *EDGE_CASE_DOCS,
        (9_100, "too short"),
        *(row[:2] for row in CLEAN_DOCS[:20]),
    ]
    expected = [row for row in rows if len(split_words(row[1])) >= 20]
    assert Counter(collect_retained_rows(drop_low_quality(documents(rows)))) == Counter(
        expected
    )


def test_empty_input_returns_no_rows():
    assert evaluate_quality(documents([])).collect() == []


def test_merged_sketches_estimate_quantiles_within_error_bound():
    rng = random.Random(0)
    values = sorted([0.0] * 500 + [rng.lognormvariate(0, 3) for _ in range(3_500)])
    df = make_df([(n % 7, v) for n, v in enumerate(values)], "part int, v double")
    partial_sketches = sketches.build_sketches(df, ["part"], "v").withColumn(
        "whole", F.col("part") < 7
    )
    probabilities = {"a": 0.1, "b": 0.25, "c": 0.5, "d": 1.0}
    estimates = sketches.estimate_quantiles(
        sketches.merge(partial_sketches, ["whole"]), ["whole"], probabilities
    ).first()
    for name, probability in probabilities.items():
        exact = values[math.ceil(probability * len(values)) - 1]
        assert estimates[name] == pytest.approx(
            exact, rel=sketches.RELATIVE_ERROR, abs=2e-6
        )
