"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from rowtide.llm.queries import resolve_tokenizer_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "key row row_key group fingerprint component first lost lines words kept n_words n_lines "
    "length offset rank ids tokens hash kind start end payload content own host path rule verdict "
    "findings entities items _salt _rank _slice a.b c`d"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklprstvz" for vowel in "aeiou"]


def random_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f\n",
    "Word",
    "two  WORDS\r\n",
    "ÉTÉ \u0130 ΟΔΟΣ 😀 a\u00a0b \u2003c \x00 \x1c d\u0301 \u0301e \ufeff 漢字 it's <|endoftext|>",
    "x" * 20_000,
    "\n".join(random_text(line, 30) for line in range(1_500)),
]
# Every edge-case text, followed by a duplicate row, a duplicate ID, null IDs and the minimum ID.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS, 9_000),
    *[(9_100, random_text("twice", 40))] * 2,
    (9_100, random_text("same id", 40)),
    (None, random_text("no id", 40)),
    (None, None),
    (-(2**63), random_text("least id", 40)),
]


def table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df_with_conflicting_columns(
    rows: Iterable[tuple], schema: pa.Schema
) -> DataFrame:
    df = SparkSession.active().createDataFrame(table(rows, schema)).repartition(3)
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS),
    )


def documents(rows: Iterable[tuple]) -> DataFrame:
    return make_df_with_conflicting_columns(rows, DOCUMENT_SCHEMA)


def make_pages_df(rows: Iterable[tuple]) -> DataFrame:
    return make_df_with_conflicting_columns(rows, PAGE_SCHEMA)


def collect_retained_rows(filtered_df: DataFrame) -> list[tuple]:
    """Return the retained (doc_id, text) pairs, asserting that all other columns pass through."""
    assert filtered_df.columns == [*DOCUMENT_SCHEMA.names, *CONFLICTING_COLUMNS]
    rows = filtered_df.collect()
    assert all(list(row[len(DOCUMENT_SCHEMA) :]) == CONFLICTING_COLUMNS for row in rows)
    return [row[:2] for row in rows]


def sample(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{corpus_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def write_tables(output_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_sample_with_edge_cases(
    corpus_dir: str, output_dir: Path
) -> tuple[str, list[tuple]]:
    """Write the sample and edge-case documents; return the directory and (doc_id, text) pairs."""
    rows = sample(corpus_dir, "documents", *DOCUMENT_SCHEMA.names) + list(
        enumerate(EDGE_CASE_TEXTS, 10**9)
    )
    return write_tables(output_dir, documents=table(rows, DOCUMENT_SCHEMA)), [
        row[:2] for row in rows
    ]


def reference_encode(
    tokenizer_name: str, eos_id: int, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
