"""Hamming distance similarity search on 64-bit codes using the generalised pigeonhole principle.

The bits are split into m parts. If thresholds T(1..m), each at least -1, sum to the distance
minus m plus 1, then two codes within the distance differ in at most T(i) bits of some part i. Any
such allocation gives exact results, so each code uses the one that minimizes its estimated
candidate count (Qin et al., ICDE 2018).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfwright.llm.arrays import lengths_to_offsets, ranges, run_offsets
from shelfwright.operators.joins import TILE_COLUMNS, tile_groups

N_BITS = 64
# Maximum bit width of the histograms used to estimate candidate counts.
SEGMENT_BITS = 16
# Shuffling a probe costs about as much as verifying this many candidates.
PROBE_COST = 100
# Buckets with more probes or codes than this are split into multiple tiles.
TILE_SIZE = 2048
# Approximate limits on the rows and candidates a task holds in memory at once.
ROWS_PER_STEP = 250_000
CANDIDATES_PER_STEP = 1_000_000


@dataclass(frozen=True)
class PigeonholeLayout:
    """Assignment of bits to parts, with distribution statistics for the `n_codes` codes.

    `shares[part][segment][d, value]` is the fraction of codes whose segment is at Hamming distance
    `d` from `value`.
    """

    max_distance: int
    n_codes: int
    parts: list[list[int]]
    shares: list[list[np.ndarray]]

    def costs(self, codes: np.ndarray, part: int) -> np.ndarray:
        """Estimate each code's candidate and probe cost in a part. Row `T + 1` is threshold `T`."""
        distances = range(self.max_distance + 1)
        distance_pmf = np.eye(len(distances), 1)
        for bits, fractions in zip(
            _split_segments(self.parts[part]), self.shares[part]
        ):
            segment_pmf = fractions[:, _extract_bits(codes, bits)]
            distance_pmf = [
                sum(distance_pmf[e] * segment_pmf[d - e] for e in range(d + 1))
                for d in distances
            ]
        n_probes = np.array(
            [[math.comb(len(self.parts[part]), d)] for d in distances], float
        )
        cumulative_costs = np.cumsum(
            self.n_codes * np.array(distance_pmf) + PROBE_COST * n_probes, axis=0
        )
        return np.vstack([np.zeros(len(codes)), cumulative_costs])

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Find the minimum-cost thresholds per part and code by dynamic programming over parts.

        A threshold T uses T + 1 of a total budget of `max_distance + 1`.
        """
        budgets = range(self.max_distance + 2)
        min_costs = np.full((len(budgets), len(codes)), np.inf)
        min_costs[0], choices = 0, []
        for part in range(len(self.parts)):
            costs = self.costs(codes, part)
            options = [
                min_costs[budget::-1] + costs[: budget + 1] for budget in budgets
            ]
            choices.append(np.array([option.argmin(axis=0) for option in options]))
            min_costs = np.array([option.min(axis=0) for option in options])
        remaining_budget = np.full(len(codes), budgets[-1])
        allocations = []
        for choice in reversed(choices):
            allocations.insert(0, choice[remaining_budget, np.arange(len(codes))])
            remaining_budget -= allocations[0]
        return np.array(allocations) - 1

    def buckets(self, codes: np.ndarray, thresholds: np.ndarray) -> Iterator[dict]:
        """Yield batches of the buckets within the threshold for each code and part."""
        for part, bits in enumerate(self.parts):
            for distance in range(min(thresholds[part].max(initial=-1), len(bits)) + 1):
                flips = combinations([1 << n for n in range(len(bits))], distance)
                masks = np.array([sum(flip) for flip in flips])
                selected = codes[thresholds[part] >= distance]
                for chunk in np.array_split(
                    selected, len(selected) * len(masks) // ROWS_PER_STEP + 1
                ):
                    values = (_extract_bits(chunk, bits)[:, None] ^ masks).ravel()
                    yield {
                        "bucket": values * N_BITS + part,
                        "code": chunk.repeat(len(masks)),
                    }


def fit_pigeonhole_layout(codes_df: DataFrame, max_distance: int) -> PigeonholeLayout:
    """Assign bits to parts and build their histograms from all the distinct `code` values."""

    def count_bit_pairs(values: np.ndarray) -> np.ndarray:
        bits = np.column_stack(
            [values[:, None] >> np.arange(N_BITS) & 1, np.ones(len(values))]
        )
        return (bits.T @ bits).ravel()

    cooccurrence = _sum_batch_counts(codes_df, count_bit_pairs).reshape(N_BITS + 1, -1)
    n_codes = int(cooccurrence[-1, -1])
    moments = cooccurrence / max(n_codes, 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    stddevs = np.sqrt(np.diag(covariance)) + 1e-9
    part_counts = range(2, max(max_distance, 1) + 2)
    n_parts = min(
        part_counts, key=lambda m: _uniform_search_cost(n_codes, m, max_distance)
    )
    parts = group_bits(np.abs(covariance / np.outer(stddevs, stddevs)), n_parts)

    segments = [bits for part in parts for bits in _split_segments(part)]
    sizes = [1 << len(bits) for bits in segments]

    def count_segment_values(values: np.ndarray) -> np.ndarray:
        counts = (
            np.bincount(_extract_bits(values, bits), None, n)
            for bits, n in zip(segments, sizes)
        )
        return np.concatenate(list(counts))

    histograms = iter(
        np.split(
            _sum_batch_counts(codes_df, count_segment_values) / max(n_codes, 1),
            np.cumsum(sizes),
        )
    )
    fractions = [
        [
            _histogram_by_distance(next(histograms), max_distance)
            for _ in _split_segments(p)
        ]
        for p in parts
    ]
    return PigeonholeLayout(max_distance, n_codes, parts, fractions)


def group_bits(correlation: np.ndarray, n_parts: int) -> list[list[int]]:
    """Split bits into evenly sized parts, greedily adding the most correlated unassigned bit."""
    unassigned = list(range(len(correlation)))
    parts = []
    for remaining_parts in range(n_parts, 0, -1):
        part = []
        for _ in range(math.ceil(len(unassigned) / remaining_parts)):
            part.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        parts.append(part)
    return parts


def find_spanning_edges(codes_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) spanning the connected components of the distinct `code` values.

    Two codes are adjacent if they are within `max_distance`. Every candidate is verified, but
    instead of all matching pairs, each task emits an edge between each code and the smallest code
    in its local component. `codes_df` is scanned several times and should be materialized.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"the distance must lie between 0 and {N_BITS - 1}")
    layout = fit_pigeonhole_layout(codes_df, max_distance)

    def generate_probes(values: np.ndarray) -> Iterator[dict]:
        return layout.buckets(values, layout.thresholds(values))

    def generate_entries(values: np.ndarray) -> Iterator[dict]:
        return layout.buckets(values, np.zeros((len(layout.parts), len(values)), int))

    join_sides = (
        _map_codes(codes_df, kernel, "bucket long, code long")
        for kernel in (generate_probes, generate_entries)
    )
    join_sides = tile_groups(
        *join_sides, "bucket", ("code", "code"), (TILE_SIZE, TILE_SIZE)
    )
    n_rows = layout.n_codes * (
        len(layout.parts) + _uniform_probe_count(len(layout.parts), max_distance)
    )
    n_partitions = int(codes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Most tiles are tiny, so batch many of them into each UDF call.
    n_bundles = max(2 * n_partitions, n_rows // ROWS_PER_STEP)
    tile_key = xxhash64("bucket", *(col(name).cast("long") for name in TILE_COLUMNS))
    probes, entries = (
        side_df.select(tile_key.alias("tile"), "code")
        .withColumn("bundle", pmod("tile", lit(n_bundles)))
        .groupBy("bundle")
        for side_df in join_sides
    )
    return probes.cogroup(entries).applyInArrow(
        lambda left, right: _verify_candidates(left, right, max_distance),
        "a long, b long",
    )


def _verify_candidates(
    probes: pa.Table, entries: pa.Table, max_distance: int
) -> pa.Table:
    entries = entries.sort_by("tile")
    entry_tiles = entries["tile"].to_numpy()
    probe_tiles = probes["tile"].to_numpy()
    probe_codes = probes["code"].to_numpy()
    entry_codes = entries["code"].to_numpy()
    starts = np.searchsorted(entry_tiles, probe_tiles)
    sizes = np.searchsorted(entry_tiles, probe_tiles, "right") - starts
    nodes = np.union1d(probe_codes, entry_codes)
    roots = np.arange(len(nodes))
    chunk_offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // CANDIDATES_PER_STEP)
    for chunk in map(slice, chunk_offsets, chunk_offsets[1:]):
        a = probe_codes[chunk].repeat(sizes[chunk])
        b = entry_codes[ranges(starts[chunk], sizes[chunk])]
        is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (a < b)
        roots = _union_roots(
            roots,
            np.searchsorted(nodes, a[is_match]),
            np.searchsorted(nodes, b[is_match]),
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each (`a`, `b`) pair and return every node's root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _extract_bits(codes: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum((codes >> bit & 1) << position for position, bit in enumerate(bits))


def _split_segments(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + SEGMENT_BITS]
        for start in range(0, len(bits), SEGMENT_BITS)
    ]


def _histogram_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a table whose row `d` holds the total mass at Hamming distance `d` from each value."""
    table = np.eye(max_distance + 1, 1) * histogram
    for bit in range(len(histogram).bit_length() - 1):
        table[1:] += table[:-1, np.arange(len(histogram)) ^ 1 << bit]
    return table


def _uniform_probe_count(n_parts: int, max_distance: int) -> int:
    """Return the probes per code when the threshold budget is split evenly across parts."""
    return sum(
        math.comb(N_BITS // n_parts, n // n_parts) for n in range(max_distance + 1)
    )


def _uniform_search_cost(n_codes: int, n_parts: int, max_distance: int) -> float:
    """Estimate the search cost per code, assuming uniformly distributed codes.

    Fewer, wider parts need more probes but keep buckets small on a large corpus.
    """
    return _uniform_probe_count(n_parts, max_distance) * (
        PROBE_COST + n_codes / 2 ** (N_BITS / n_parts)
    )


def _map_codes(
    codes_df: DataFrame, kernel: Callable[[np.ndarray], Iterator[dict]], schema: str
) -> DataFrame:
    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(pa.record_batch, kernel(batch["code"].to_numpy()))

    return codes_df.select("code").mapInArrow(apply_kernel, schema)


def _sum_batch_counts(
    codes_df: DataFrame, count: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `count` to each batch of codes and sum the fixed-length results element-wise."""

    def emit_sparse_counts(values: np.ndarray) -> Iterator[dict]:
        counts = count(values).astype(np.int64)
        yield {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}

    sums = (
        _map_codes(codes_df, emit_sparse_counts, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(len(count(np.zeros(0, np.int64))))
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals
