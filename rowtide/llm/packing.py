"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Packing is global across the corpus. Spark computes a histogram of piece lengths, which has at most
``capacity`` rows, and ``rowtide.llm.packing_plan`` turns it into placements. Each piece is then
joined to its placement by its length and its rank among pieces of that length.

Edge cases: a null or empty text yields one piece containing only the end token. Every row is
packed, even if its id is null or duplicated. Pieces of equal length are ranked by id, piece number
and content checksum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.values import integer_divide
from rowtide.llm.columns import null_to_empty
from rowtide.llm.packing_plan import Placement, plan_placements
from rowtide.llm.tokens import broadcast_encoder
from rowtide.operators.running import WindowFrame, running_sum, with_running
from rowtide.scratch import materialize


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity in tokens, and the grouping granularity for large pieces.

    Rounding lengths up within a group wastes under ``capacity / n_groups`` tokens per large piece.
    """

    capacity: int = 2048
    n_groups: int = 512
    small_share: float = 1 / 3


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Run :func:`split_into_pieces` and assign each piece a ``sequence_id`` and ``offset``."""
    return place_pieces(
        split_into_pieces(docs, tokenizer_path, end_id, config.capacity), config
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` number, its ``start`` in the document, its
    ``length``, its ``ids`` as little-endian uint32 values, and their checksum ``ids_crc32``.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, n_tokens in encoder.value.encode_batches(batches):
            n_pieces = -(-n_tokens // capacity)
            doc_idx = np.arange(len(n_tokens)).repeat(n_pieces)
            piece_idx = (
                np.arange(len(doc_idx)) - (n_pieces.cumsum() - n_pieces)[doc_idx]
            )
            lengths = np.minimum(n_tokens[doc_idx] - piece_idx * capacity, capacity)
            chunks = np.split(
                token_ids.astype("<u4", copy=False), lengths.cumsum()[:-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": [chunk.tobytes() for chunk in chunks],
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    pieces = texts.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def place_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Requires ``doc_id``, ``piece``, ``length`` and ``ids_crc32``. Other columns are passed through,
    so callers that only need the layout can drop ``ids`` first.
    """
    sort_key = F.struct("doc_id", "piece", "ids_crc32").alias("identity")
    payload = F.struct("*").dropFields("sequence_id", "offset").alias("own")
    materialized = materialize(pieces.select("length", sort_key, payload))
    histogram = dict(materialized.groupBy("length").count().take(config.capacity + 1))
    placements = plan_placements(
        histogram, config.capacity, config.n_groups, config.small_share
    )
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )

    n_preceding = running_sum(F.lit(1), WindowFrame.BEFORE)
    ranked = with_running(
        materialized, {"rank": n_preceding}, order=["identity"], by=["length"]
    )
    rank = F.col("rank")
    per_sequence = F.col("per_sequence")
    relative_rank = rank - F.col("first_rank")
    sequence_id = F.col("first_sequence") + integer_divide(relative_rank, per_sequence)
    offset = F.col("offset") + relative_rank % per_sequence * F.col("length")
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter((relative_rank >= 0) & (rank < F.col("end_rank")))
        .select("own.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
