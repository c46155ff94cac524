"""Near-duplicate detection using SimHash fingerprints of word shingles.

Texts are scanned once to compute fingerprints. These are deduplicated before the search, so any
number of exact duplicates costs a single entry. ``rowtide.llm.hamming`` finds the edges.

Edge cases: null or blank text has fingerprint 0 and is matched like any other. Rows with duplicate
ids are treated separately. A component's id is null only if it contains no non-null id.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.columns import null_to_empty, row_key
from rowtide.llm.hamming import to_bit_matrix, find_hamming_edges
from rowtide.operators.components import connected_components
from rowtide.operators.skew import salted_join, top_row_per_key
from rowtide.scratch import materialize


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprint settings and the maximum Hamming distance between matching fingerprints.

    ``n_parts`` only tunes the search; see :func:`rowtide.llm.hamming.find_hamming_edges`.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    n_parts: int = 3


def compute_fingerprint(
    text: Column, config: SimHashConfig = SimHashConfig()
) -> Column:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle
    counts, and a text shorter than the shingle size is treated as a single shingle.
    """

    def hash_text(utf8: bytes) -> int:
        words = utf8.lower().split()
        width = min(config.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(config.seed)), np.uint64
        )
        bit_counts = to_bit_matrix(hashes).sum(axis=0, dtype=np.uint32)
        return np.packbits(bit_counts > len(hashes) // 2, bitorder="little").view(
            "<i8"
        )[0]

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((hash_text(utf8.as_py()) for utf8 in texts), pa.int64())

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the smallest id in the row's connected component, including its own.
    """
    fingerprints = _fingerprint_documents(docs, config)
    components = materialize(_assign_components(fingerprints, config))
    joined = salted_join(
        components.drop("first"),
        _select_representatives(components),
        ["component"],
        "inner",
    )
    component_ids = joined.select(
        "fingerprint", F.col("key.doc_id").alias("component_id")
    )
    labeled_docs = salted_join(fingerprints, component_ids, ["fingerprint"], "inner")
    return labeled_docs.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with the smallest id and all its columns."""
    representatives = _select_representatives(
        _assign_components(_fingerprint_documents(docs, config), config)
    )
    keyed_rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = top_row_per_key(keyed_rows, ["key"], [F.col("key")])
    return deduplicated.join(representatives, "key", "left_semi").select("row.*")


def _fingerprint_documents(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    fingerprint = compute_fingerprint(null_to_empty("text"), config)
    return materialize(
        docs.select(row_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _assign_components(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` row and its connected ``component``."""
    sort_key = F.struct(F.isnull("key.doc_id").alias("has_no_id"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_hamming_edges(distinct, config.max_distance, config.n_parts)
    )
    joined = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.min("first")["key"].alias("key"))
