"""Distributed connected components for graphs of any size.

Uses local contraction (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
Contractions", 2018). Each iteration labels every node with the minimum-hash node within two hops
and merges nodes that share a label. The graph shrinks by a constant factor per iteration, even if
it is one long chain, and a hub merges with all of its leaves at once. This repeats until no edges
remain. Before each iteration, every task contracts its partition's edges into stars. Like a partial
aggregate before a shuffle, this does work locally, which reduces the number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.skew import HotKeys, find_hot_keys, salted_join
from rowtide.scratch import materialize

ARROW_BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, a member node's id.

    Node ids can be numeric, string or binary. Nodes with only self-loops are omitted.
    """
    edges = materialize(_simplify_edges(edges))
    label_history = []
    while not edges.isEmpty():
        adjacency = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
        hot_keys = find_hot_keys(adjacency, ["node"])
        labels = materialize(
            _min_hash_labels(adjacency, hot_keys, seed=len(label_history))
        )
        label_history.append(labels)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", labels, hot_keys), "b", labels, hot_keys
        )
        edges = materialize(_simplify_edges(contracted_edges))

    # Later iterations have fewer nodes, so resolving labels in reverse keeps the joins small.
    components = (
        label_history.pop() if label_history else edges.toDF("node", "component")
    )
    while label_history:
        components = _relabel_nodes(label_history.pop(), "component", components)
    return components


def to_star_edges(edges: pa.Table) -> pa.Table:
    """Convert each component to a star that links every other node ``a`` to its root ``b``."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks, edges["a"].type)
    encoded = endpoints.combine_chunks().dictionary_encode()
    nodes = encoded.dictionary
    pairs = encoded.indices.to_numpy().reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[pairs[0]] != parent[pairs[1]]).any():
        np.minimum.at(parent, parent[pairs].max(axis=0), parent[pairs].min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.table({"a": nodes, "b": nodes.take(parent)}).filter(
        parent != np.arange(len(nodes))
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates, then form stars in each partition, preserving components."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, ARROW_BATCHES_PER_CHUNK):
            yield from to_star_edges(pa.Table.from_batches(chunk)).to_batches()

    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    distinct_edges = (
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return distinct_edges.mapInArrow(
        contract_partition, f"a {node_type}, b {node_type}"
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, if it has one."""
    joined_df = salted_join(df, labels.toDF(column, "_new"), [column], "left", hot_keys)
    return joined_df.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def _min_hash_labels(adjacency: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Label each node with the minimum-hash node within two hops."""

    def hash_priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("node"),
        )

    def select_min_label(df: DataFrame, candidate: Column) -> DataFrame:
        return df.groupBy("node").agg(F.min(candidate)["node"].alias("component"))

    one_hop_labels = materialize(
        select_min_label(
            adjacency, F.least(hash_priority("node"), hash_priority("neighbour"))
        )
    )
    return select_min_label(
        _relabel_nodes(adjacency, "neighbour", one_hop_labels, hot_keys),
        hash_priority("neighbour"),
    )
