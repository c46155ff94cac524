"""Write and read a corpus as bit-packed token ids in document order.

Tasks write ``rowtide.llm.token_format`` files in parallel, each for a range of document ids. A
Parquet manifest, written last, lists the committed files and their start offsets in the corpus.
Readers return ``ids`` as little-endian unsigned 32-bit integers.

Edge cases: null or empty text is stored as just the end token. Every row is stored, with null ids
first and duplicate ids ordered by text hash. Empty input produces no token files.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.files import qualify_uri
from rowtide.llm.columns import null_to_empty
from rowtide.llm.task_files import (
    AtomicFileWriter,
    repartition_by_file,
    open_file,
    batch_by_size,
)
from rowtide.llm.token_format import TokenFile, write_tokens
from rowtide.llm.tokens import broadcast_encoder
from rowtide.operators.running import WindowFrame, running_sum, with_running
from rowtide.scratch import materialize

IDS_PER_READ = 2**21
# Bin size, in tokens, for the range join between requested ranges and files.
IDS_PER_STRETCH = 2**24
GROUPS_PER_CHUNK = 8


@dataclass(frozen=True)
class TokenLayout:
    """Tokens per block (the unit of reading) and the token count that triggers a file rollover."""

    block_size: int = 2**16
    file_size: int = 2**27


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids to a new shared folder."""
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)
    files_uri = _files_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        bit_width = encoder.value.greatest_id.bit_length()
        encoded = encoder.value.encode_batches(batches)
        batches_by_file = batch_by_size(
            encoded, lambda batch: len(batch[1]), layout.file_size
        )
        for file_index, file_batches in enumerate(batches_by_file):
            with AtomicFileWriter(
                files_uri, f"part-{partition_id:07}-{file_index:04}", ".tokens"
            ) as out:
                n_tokens = write_tokens(out, file_batches, bit_width, layout.block_size)
            yield pa.record_batch({"file": [out.name], "n_tokens": [n_tokens]})

    # The source partition id breaks ties, so even duplicate rows can be spread across partitions.
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(null_to_empty("text")).alias("content"),
        F.spark_partition_id().alias("origin"),
        null_to_empty("text").alias("text"),
    )
    sort_cols = ["doc_id", "content", "origin"]
    sorted_texts = texts.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    written_files = materialize(
        sorted_texts.mapInArrow(write_partition, "file string, n_tokens long")
    )
    start_offsets = {"start": running_sum("n_tokens", WindowFrame.BEFORE)}
    with_running(written_files, start_offsets, order=["file"]).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids``."""
    files_uri = _files_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(files_uri, entry["file"]) as source:
                yield from _read_document_batches(TokenFile(source), entry["start"])

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return repartition_by_file(_manifest(spark, folder)).mapInArrow(
        read_partition, schema
    )


def read_token_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Read the token ``ids`` for each distinct ``[start, end)`` range of corpus offsets.

    Only blocks that overlap a range are read. Ranges are clipped to the corpus bounds, and are
    dropped if they are empty after clipping or have a null bound.
    """
    files_uri = _files_uri(ranges.sparkSession, folder)

    def read_spans(requests: pa.Table) -> pa.Table:
        with open_file(files_uri, requests["file"][0].as_py()) as source:
            token_file = TokenFile(source)
            spans = zip(requests["first"].to_pylist(), requests["beyond"].to_pylist())
            ids = pa.array(
                [token_file.read(*span).tobytes() for span in spans], pa.binary()
            )
        return requests.select(["start", "end", "file"]).append_column("ids", ids)

    file_ranges = _manifest(ranges.sparkSession, folder).select(
        "file",
        F.col("start").alias("base"),
        (F.col("start") + F.col("n_tokens")).alias("limit"),
    )
    n_tokens = file_ranges.agg(F.max("limit")).first()[0] or 0

    def explode_bins(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        clipped = (
            f"least(greatest({name}, 0), {n_tokens})" for name in (start_col, end_col)
        )
        first_bin, last_bin = (
            F.expr(f"{offset} DIV {IDS_PER_STRETCH}") for offset in clipped
        )
        return df.withColumn("stretch", F.explode(F.sequence(first_bin, last_bin)))

    overlaps = (
        explode_bins(ranges.select("start", "end").dropna().distinct(), "start", "end")
        .join(explode_bins(file_ranges, "base", "limit"), "stretch")
        .withColumn("first", F.greatest("start", "base") - F.col("base"))
        .withColumn("beyond", F.least("end", "limit") - F.col("base"))
        .filter(f"first < beyond AND (base + first) DIV {IDS_PER_STRETCH} = stretch")
        .withColumns({name: F.col(name).cast("long") for name in ("start", "end")})
        .withColumn("group", F.pmod(F.xxhash64("start", "end"), GROUPS_PER_CHUNK))
    )
    parts = overlaps.groupBy("file", "stretch", "group").applyInArrow(
        read_spans, "start long, end long, file string, ids binary"
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("file", "ids")))["ids"]
    concatenated = F.aggregate(
        sorted_parts, F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return parts.groupBy("start", "end").agg(concatenated.alias("ids"))


def _files_uri(spark: SparkSession, folder: str) -> str:
    return qualify_uri(spark, f"{folder}/files")


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("file string, n_tokens long, start long").parquet(
        f"{folder}/manifest"
    )


def _read_document_batches(
    token_file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    ends = token_file.documents["n_ids"].cumsum()
    splits = np.unique(ends // IDS_PER_READ, return_index=True)[1][1:]
    for entries, batch_ends in zip(
        np.split(token_file.documents, splits), np.split(ends, splits)
    ):
        starts = batch_ends - entries["n_ids"]
        ids = token_file.read(starts[0], batch_ends[-1])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["has_no_id"].copy()
                ),
                "start": file_start + starts,
                "n_tokens": entries["n_ids"].copy(),
                "ids": [
                    tokens.tobytes() for tokens in np.split(ids, starts[1:] - starts[0])
                ],
            }
        )
