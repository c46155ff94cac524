"""Transform raw documents into packed training sequences in five stages.

    spark-submit corpus_pipeline.py /data/corpus /data/packed

Each stage takes a SparkSession, the previous stage's output, and the input data directory. Its
result is materialized as Parquet, so losing an executor never forces a whole stage to be rerun.
All stages except the last preserve their input columns. See the operators in ``rowtide.llm`` for
how each handles nulls, duplicate rows and empty text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.decontamination import drop_contaminated
from rowtide.llm.line_dedup import dedup_lines
from rowtide.llm.packing import pack_documents
from rowtide.llm.quality import drop_low_quality
from rowtide.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
)
from rowtide.llm.simhash import drop_near_duplicates
from rowtide.scratch import materialize
from rowtide.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, keeping every document even if all its lines are removed.

    If the ``n_chars`` column exists, it is recomputed for modified documents.
    """
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = F.when(F.size("dropped") > 0, updated_row).otherwise(F.col("row"))
    return dedup_lines(docs).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` item or a variant with different parameters."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences: one row per chunk, with its position and token IDs."""
    packed_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
