"""Hamming similarity join on 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m parts and assign each a radius of at least -1, such that the radii sum to
d - m + 1. Two fingerprints within distance d are then within the radius in at least one part
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such allocation finds every pair,
so each fingerprint uses the one with the lowest estimated cost: a large radius where its value is
rare, and no probes (-1) where it is common. Grouping correlated bits amplifies that difference.

Only two fixed-size aggregates are collected to the driver: bit pair counts and small histograms.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.components import to_star_edges
from rowtide.scratch import materialize

FINGERPRINT_BITS = 64
HISTOGRAM_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 20
ROWS_PER_GROUP = 30_000
MAX_BUFFERED_EDGES = 500_000


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    byte_matrix = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(byte_matrix, axis=1, bitorder="little")


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, n_parts: int = 3, tile_size: int = 2_000
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs within ``max_distance``.

    Each task reduces its verified pairs to star graphs, so the number of edges for a dense cluster
    is linear in its size rather than quadratic.

    Args:
        fingerprints: a materialized DataFrame with distinct 64-bit integers in ``fingerprint``.
        n_parts: fewer parts mean more probes and fewer candidates. At distance 4, two are cheaper
            than three above roughly 500 million fingerprints.
        tile_size: buckets with more fingerprints are split into tiles and spread across tasks.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or not 1 <= n_parts <= FINGERPRINT_BITS:
        raise ValueError(
            "the distance must be 0 to 63, and the number of parts 1 to 64"
        )
    fingerprints = fingerprints.select("fingerprint")
    plan = ProbePlan.fit(fingerprints, max_distance, n_parts)
    entries = _entries(fingerprints, plan)
    cells = _assign_cells(
        entries, _build_flip_masks(fingerprints.sparkSession, plan), tile_size
    )

    def verify(group: pa.Table) -> pa.Table:
        return _verify_candidates(group, max_distance)

    n_groups = 1 + plan.n_rows * plan.usual_entries // ROWS_PER_GROUP
    grouped = cells.withColumn("group", F.pmod("cell", F.lit(n_groups))).groupBy(
        "group"
    )
    return grouped.applyInArrow(verify, "a long, b long")


@dataclass(frozen=True)
class ProbePlan:
    """A bit partitioning and the statistics for estimating a fingerprint's candidates per part.

    A part is too wide for one histogram, so it is split into chunks assumed to be independent.
    ``rings[part][chunk][value, d]`` is the fraction of fingerprints at distance d from that value.
    """

    parts: list[np.ndarray]
    rings: list[list[np.ndarray]]
    n_rows: int
    max_distance: int
    max_radius: int

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int, n_parts: int) -> ProbePlan:
        n_rows = max(fingerprints.count(), 1)
        max_radius = min(max_distance, max_distance // n_parts + 1)

        def count_bit_pairs(bits: np.ndarray) -> np.ndarray:
            return bits.T.astype(float) @ bits.astype(float)

        parts = partition_bits_by_correlation(
            _aggregate_bit_counts(fingerprints, count_bit_pairs) / n_rows, n_parts
        )

        def build_histograms(bits: np.ndarray) -> np.ndarray:
            chunks = (values for part in parts for values in _chunk_values(bits, part))
            return np.stack(
                [np.bincount(chunk, minlength=2**HISTOGRAM_BITS) for chunk in chunks]
            )

        freqs = iter(_aggregate_bit_counts(fingerprints, build_histograms) / n_rows)
        rings = [
            [
                _shares_by_distance(next(freqs), max_radius)
                for _ in _split_into_chunks(part)
            ]
            for part in parts
        ]
        return cls(parts, rings, n_rows, max_distance, max_radius)

    @property
    def usual_entries(self) -> int:
        """The number of index entries and probes per fingerprint, assuming roughly equal radii."""
        allocation = np.array_split(range(self.max_distance + 1), len(self.parts))
        return sum(
            1 + _hamming_ball_size(len(part), len(units) - 1)
            for part, units in zip(self.parts, allocation)
        )

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate costs in units of candidates, indexed by ``[fingerprint, part, radius + 1]``."""
        bits = to_bit_matrix(values)
        radii = range(self.max_radius + 1)
        costs = np.zeros((len(values), len(self.parts), len(radii) + 1))
        for part_idx, (part, rings) in enumerate(zip(self.parts, self.rings)):
            pmf, *other_pmfs = (
                ring[chunk] for ring, chunk in zip(rings, _chunk_values(bits, part))
            )
            for other_pmf in other_pmfs:
                pmf = np.stack(
                    [(pmf[:, : d + 1] * other_pmf[:, d::-1]).sum(1) for d in radii], 1
                )
            n_probes = np.array(
                [_hamming_ball_size(len(part), radius) for radius in radii]
            )
            costs[:, part_idx, 1:] = (
                self.n_rows * pmf.cumsum(axis=1) + PROBE_COST * n_probes
            )
        return costs


def partition_bits_by_correlation(
    pair_freqs: np.ndarray, n_parts: int
) -> list[np.ndarray]:
    """Partition the bits into equal-width parts, greedily adding the most correlated bit to each.

    ``pair_freqs[i, j]`` is the fraction of fingerprints in which bits i and j are both set.
    """
    bit_freqs = np.diag(pair_freqs)
    stddev = np.sqrt(bit_freqs * (1 - bit_freqs)) + 1e-9
    abs_corr = np.abs(pair_freqs - np.outer(bit_freqs, bit_freqs)) / np.outer(
        stddev, stddev
    )
    np.fill_diagonal(abs_corr, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for width in map(len, np.array_split(range(FINGERPRINT_BITS), n_parts)):
        part = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(np.array(part))
    return parts


def find_optimal_radii(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Find each fingerprint's minimum-cost radii by dynamic programming over the parts.

    The budget is ``max_distance + 1`` units. Radius r uses r + 1 of them and costs
    ``costs[fingerprint, part, r + 1]``.
    """
    n_rows, n_parts, n_choices = costs.shape
    n_units = max_distance + 1
    min_cost = np.full((n_rows, n_units + 1), np.inf)
    min_cost[:, 0] = 0
    choices = []
    for part in range(n_parts):
        options = np.full((n_choices, *min_cost.shape), np.inf)
        for units in range(n_choices):
            options[units, :, units:] = (
                min_cost[:, : n_units + 1 - units] + costs[:, part, [units]]
            )
        choices.append(options.argmin(axis=0))
        min_cost = options.min(axis=0)

    radii = np.empty((n_rows, n_parts), np.int32)
    remaining = np.full(n_rows, n_units)
    for part in reversed(range(n_parts)):
        units = choices[part][np.arange(n_rows), remaining]
        radii[:, part], remaining = units - 1, remaining - units
    return radii


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _split_into_chunks(part: np.ndarray) -> list[np.ndarray]:
    return np.array_split(part, math.ceil(len(part) / HISTOGRAM_BITS))


def _chunk_values(bits: np.ndarray, part: np.ndarray) -> list[np.ndarray]:
    return [
        bits[:, chunk] @ (1 << np.arange(len(chunk)))
        for chunk in _split_into_chunks(part)
    ]


def _shares_by_distance(freqs: np.ndarray, max_radius: int) -> np.ndarray:
    values = np.arange(len(freqs))
    flip_masks = (values[np.bitwise_count(values) == d] for d in range(max_radius + 1))
    return np.stack(
        [freqs[values[:, None] ^ masks].sum(axis=1) for masks in flip_masks], axis=1
    )


def _aggregate_bit_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch's bit matrix and sum the resulting fixed-shape arrays."""
    zeros = count_fn(np.empty((0, FINGERPRINT_BITS), np.uint8)).astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(to_bit_matrix(batch[0].to_numpy())) for batch in batches), zeros
        ).ravel()
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"place": indices, "n": counts[indices].astype(np.int64)})

    sums = (
        fingerprints.mapInArrow(count_partition, "place long, n long")
        .groupBy("place")
        .sum("n")
        .toArrow()
    )
    total = zeros.copy()
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _build_bitmask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(
        1 << int(bit) if bit < FINGERPRINT_BITS - 1 else -(1 << int(bit))
        for bit in bits
    )


def _entries(fingerprints: DataFrame, plan: ProbePlan) -> DataFrame:
    """Emit an index entry and a probe per fingerprint and part, with the part's bits as ``key``."""

    @F.arrow_udf("array<int>")
    def compute_radii(values: pa.Array) -> pa.Array:
        radii = find_optimal_radii(plan.costs(values.to_numpy()), plan.max_distance)
        offsets = np.arange(len(values) + 1) * len(plan.parts)
        return pa.ListArray.from_arrays(offsets, radii.ravel())

    entries = [
        F.struct(
            F.lit(part_idx).alias("part"),
            F.col("fingerprint")
            .bitwiseAND(F.lit(_build_bitmask(part)).cast("long"))
            .alias("key"),
            F.lit(is_probe).alias("is_probe"),
            (F.col("radii")[part_idx] if is_probe else F.lit(0)).alias("radius"),
        )
        for part_idx, part in enumerate(plan.parts)
        for is_probe in (False, True)
    ]
    with_radii = materialize(
        fingerprints.withColumn("radii", compute_radii("fingerprint"))
    )
    return with_radii.select("fingerprint", F.inline(F.array(*entries)))


def _build_flip_masks(spark: SparkSession, plan: ProbePlan) -> DataFrame:
    """Build all XOR masks that flip up to ``radius`` bits of a part.

    The table is broadcast because its size is independent of the data.
    """
    flip_masks = [
        {"part": part_idx, "radius": radius, "flip": _build_bitmask(bits)}
        for part_idx, part in enumerate(plan.parts)
        for radius in range(plan.max_radius + 1)
        for distance in range(radius + 1)
        for bits in combinations(part, distance)
    ]
    return F.broadcast(spark.createDataFrame(pa.Table.from_pylist(flip_masks)))


def _assign_cells(
    entries: DataFrame, flip_masks: DataFrame, tile_size: int
) -> DataFrame:
    """Assign index entries and probes to cells so each probe is compared with its entire bucket.

    A skewed bucket is salted into a grid: both sides are split into tiles, and every tile is
    replicated for each tile on the other side.
    """

    def expand_probes(df: DataFrame) -> DataFrame:
        with_masks = df.join(flip_masks, ["part", "radius"])
        return with_masks.withColumn("key", F.col("key").bitwiseXOR(F.col("flip")))

    def count_tiles(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("count"))) / tile_size)

    def select_by_side(probe_value: Column, index_value: Column) -> Column:
        return F.when(is_probe, probe_value).otherwise(index_value)

    is_probe = F.col("is_probe")
    bucket_sizes = entries.groupBy("part", "key", "is_probe", "radius").count()
    grids = (
        expand_probes(bucket_sizes.filter(F.col("count") > tile_size))
        .groupBy("part", "key")
        .agg(
            count_tiles(is_probe).alias("probe_tiles"),
            count_tiles(~is_probe).alias("index_tiles"),
        )
    )
    probe_tiles, index_tiles = (
        F.nvl(name, F.lit(1)) for name in ("probe_tiles", "index_tiles")
    )
    tile = F.pmod(F.xxhash64("fingerprint"), select_by_side(probe_tiles, index_tiles))
    other_tile = F.col("other")
    cell = F.xxhash64(
        "part",
        "key",
        select_by_side(tile, other_tile),
        select_by_side(other_tile, tile),
    )
    return (
        expand_probes(entries)
        .join(materialize(grids), ["part", "key"], "left")
        .withColumn(
            "other",
            F.explode(
                F.sequence(F.lit(0), select_by_side(index_tiles, probe_tiles) - 1)
            ),
        )
        .select(cell.alias("cell"), "is_probe", "fingerprint")
    )


def _verify_candidates(group: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with the fingerprints indexed in its cell."""
    sorted_group = group.select(["cell", "is_probe", "fingerprint"]).sort_by("cell")
    cells, is_probe, values = (column.to_numpy() for column in sorted_group.columns)
    indexed = values[~is_probe]
    probes = values[is_probe]
    cursor = np.searchsorted(cells[~is_probe], cells[is_probe], "left")
    end = np.searchsorted(cells[~is_probe], cells[is_probe], "right")

    edges = [pa.table({"a": probes[:0], "b": probes[:0]})]
    n_buffered = 0
    while (has_next := cursor < end).any():
        probes = probes[has_next]
        cursor = cursor[has_next]
        end = end[has_next]
        candidates = indexed[cursor]
        distance = np.bitwise_count((probes ^ candidates).view(np.uint64))
        if (is_match := (distance <= max_distance) & (candidates < probes)).any():
            edges.append(pa.table({"a": probes[is_match], "b": candidates[is_match]}))
            n_buffered += len(edges[-1])
        if n_buffered > MAX_BUFFERED_EDGES:
            edges = [to_star_edges(pa.concat_tables(edges))]
            n_buffered = 0
        cursor += 1
    return to_star_edges(pa.concat_tables(edges))
