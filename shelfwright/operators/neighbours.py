"""Exact and approximate top-k maximum inner product search.

Probes (query vectors) and members (the vectors searched) are rows of (`id`, `vector`). Results are
rows of (`probe`, `member`, `similarity`, `position`). Ties go to the lower id.
"""

import math
import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shelfwright.functions.compare import SCORE_DECIMALS, round_score
from shelfwright.functions.vectors import (
    array_sum,
    direction,
    distance,
    length,
    mean_vector,
)
from shelfwright.operators.joins import TILE_COLUMNS, lookup, tile_groups
from shelfwright.operators.ordering import rank_top_k, running_totals
from shelfwright.operators.projection import union_all
from shelfwright.scratch import materialize

# Maximum probes and members per tile, and the number of scores computed per batch.
TILE_SIZES = (16_384, 16_384)
SCORES_PER_STEP = 2**18

# Mean number of members per index cell, and of child cells per parent cell.
CELL_SIZE = 1024
FAN_OUT = 512
MIN_CELLS_PROBED = 12
MIN_CELLS_PER_BAND = 6

# For up to this many probes, a brute-force scan is cheaper than building the index.
MAX_SCANNING_PROBES = 512


def exact_neighbours(probes: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Return each probe's exact top `k` members, excluding itself.

    A probe searches its nearest cell, then only cells that could hold a better match. A member's
    score is at most the centroid's score plus the probe's norm times the cell's radius.
    """
    points = _union_points(probes, _limit_duplicate_vectors(members, k + 1))
    if points.filter("is_probe").count() <= MAX_SCANNING_PROBES:
        single_cell = points.withColumn("cell", lit(0))
        return _top(
            _search(single_cell.filter("is_probe"), single_cell.filter("is_member"), k),
            k,
        )
    queries, index = _assign_cells(points)
    initial = materialize(
        _top(_search(queries.withColumn("cell", _nearest_cell()), index, k), k),
        "first-cell",
    )
    additional = _search(
        cells_within_reach(_with_score_thresholds(queries, initial, k), index), index, k
    )
    return _top(initial.drop("position").union(additional), k)


def cells_within_reach(seekers: DataFrame, filed: DataFrame) -> DataFrame:
    """Pair each probe in `seekers` with every `cell` that could meet its score threshold (`bar`).

    `filed` holds the members with their assigned cells. Each probe's nearest cell is omitted.
    """
    n_dims = filed.select(F.size("vector")).first()[0]
    centroids = materialize(
        filed.groupBy("cell").agg(mean_vector("vector", n_dims).alias("centre")),
        "cells",
    )
    by_cell = lookup(filed, centroids, "cell").groupBy("cell", "centre")
    bounding_balls = by_cell.agg(
        array_append("centre", F.max(distance("vector", "centre"))).alias("vector")
    )
    # Appending the norm and the radius as an extra dimension turns the bound into a dot product.
    augmented_vector = array_append("vector", length("vector")).alias("vector")
    candidate_cells = _top_k_in_cells(
        seekers.select("id", augmented_vector, "bar", lit(0).alias("cell")),
        materialize(bounding_balls, "cells").selectExpr(
            "cell AS id", "vector", "0 AS cell"
        ),
        TILE_SIZES[1],
    )
    probe_cells = seekers.join(
        candidate_cells.selectExpr("probe AS id", "member AS cell"), "id"
    )
    return materialize(
        probe_cells.filter(col("cell") != get("cells", 0)).drop("cells"), "visits"
    )


def approximate_neighbours(
    probes: DataFrame, members: DataFrame, k: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Return each probe's approximate top `k` members, with about 90% recall at near-linear cost.

    Members are clustered by direction into cells around sampled leaders, and a probe searches only
    the cells of its nearest leaders. The (`probe`, `member`) pairs in `excluded` are never
    returned. If `excluded` is None, each probe excludes the member with the same id.
    """
    members = _limit_duplicate_vectors(members, k + 1, excluded)
    queries, index = _assign_cells(_union_points(probes, members))
    exclusions = (
        None
        if excluded is None
        else materialize(_exclusions_by_cell(excluded, index), "exclusions")
    )
    # Matches in the nearest cell set a score threshold that prunes most results from other cells.
    initial = _search(queries.withColumn("cell", _nearest_cell()), index, k, exclusions)
    initial = materialize(_top(initial, k), "first-cell")
    other_cells = explode(F.slice("cells", 2, F.size("cells")))
    additional = _search(
        _with_score_thresholds(queries, initial, k).withColumn("cell", other_cells),
        index,
        k,
        exclusions,
    )
    return _top(initial.drop("position").union(additional), k)


def find_neighbours_by_norm(
    probes: DataFrame, members: DataFrame, k: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Extend `approximate_neighbours` to members whose norms vary too much to search by direction.

    Norm bands are searched in descending order. A probe stops early once no remaining member can
    reach its `k`-th best score. A band is indexed only if both it and the set of active probes are
    large; otherwise a brute-force scan is cheaper, and exact.
    """
    scan_limit = MIN_CELLS_PROBED * CELL_SIZE
    bands = _build_norm_bands(members)
    finalized = []
    matches = None
    if not bands:
        return _scan(probes, members, 1, k, excluded)
    for band_index, band in enumerate(bands):
        if matches is not None:
            is_finished = col("bar") > band.reach + 10.0**-SCORE_DECIMALS
            probes = _with_score_thresholds(probes.select("id", "vector"), matches, k)
            probes = materialize(
                probes.filter(~is_finished.eqNullSafe(True)), "open-probes"
            )
            if probes.isEmpty():
                break
            active_ids = probes.selectExpr("id AS probe")
            finalized.append(matches.join(active_ids, "probe", "anti"))
            matches = matches.join(active_ids, "probe", "semi")

        has_few_probes = probes.count() <= scan_limit
        bands_to_search = bands[band_index:] if has_few_probes else [band]
        candidates = union_all(b.members for b in bands_to_search)
        if has_few_probes or band.size <= scan_limit:
            n_cells = math.ceil(sum(b.size for b in bands_to_search) / scan_limit)
            new_matches = _scan(probes, candidates, n_cells, k, excluded)
        else:
            new_matches = approximate_neighbours(probes, candidates, k, excluded)
        matches = (
            new_matches
            if matches is None
            else _top(matches.union(new_matches).drop("position"), k)
        )
        if bands_to_search[-1] is bands[-1]:
            break
        matches = materialize(matches, "longer-members")
    return union_all([*finalized, matches])


class _NormBand(NamedTuple):
    """Members in one norm range. `reach` bounds a probe's score in this and all lower bands."""

    members: DataFrame
    size: int
    reach: Column


def _build_norm_bands(members: DataFrame) -> list[_NormBand]:
    """Group members into bands of descending norm, scaling each dimension by its root mean square.

    Unscaled norms give no useful bound when members are tiny in a dimension where probes are not.
    """
    by_dimension = members.select(posexplode("vector")).groupBy("pos")
    rms_by_dimension = sorted(by_dimension.agg(sqrt(avg(F.pow("col", 2)))).collect())
    if not rms_by_dimension:
        return []
    scales = lit([rms or 1.0 for _, rms in rms_by_dimension])
    member_norm = length(zip_with("vector", scales, lambda value, scale: value / scale))
    probe_norm = length(zip_with("vector", scales, lambda value, scale: value * scale))
    norm_bin = ceil(4 * log2(member_norm + sys.float_info.min))
    members = materialize(
        members.select("id", "vector", norm_bin.alias("step")), "lengths"
    )

    values = [col("vector")[i] for i in range(len(rms_by_dimension))]
    ranges = array(*(array(F.min(value), F.max(value)) for value in values))
    bins = members.groupBy("step").agg(
        F.count("*").alias("size"), ranges.alias("ranges")
    )
    bins = sorted(bins.collect(), reverse=True)
    starts, n_banded, band_size = [0], 0, 0
    for bin_index, row in enumerate(bins):
        # Each band is as large as all previous bands combined, which keeps the band count low. An
        # oversized bin starts a new band, so that probes that have already finished can skip it.
        target_size = max(n_banded, MIN_CELLS_PER_BAND * CELL_SIZE)
        if band_size >= target_size or (
            band_size and band_size + row.size > 2 * target_size
        ):
            starts = [*starts, bin_index]
            n_banded = n_banded + band_size
            band_size = 0
        band_size += row.size

    def build_band(start: int, end: int) -> _NormBand:
        band_bins = bins[start:end]
        tail_ranges = np.array([row.ranges for row in bins[start:]])
        bbox = lit(
            np.column_stack(
                [tail_ranges.min(axis=(0, 2)), tail_ranges.max(axis=(0, 2))]
            ).tolist()
        )
        max_products = zip_with(
            "vector", bbox, lambda x, bounds: greatest(x * bounds[0], x * bounds[1])
        )
        return _NormBand(
            members.filter(
                col("step").between(band_bins[-1].step, band_bins[0].step)
            ).drop("step"),
            sum(row.size for row in band_bins),
            least(array_sum(max_products), probe_norm * 2 ** (band_bins[0].step / 4)),
        )

    return list(map(build_band, starts, [*starts[1:], len(bins)]))


def _scan(
    probes: DataFrame,
    members: DataFrame,
    n_cells: int,
    k: int,
    excluded: DataFrame | None,
) -> DataFrame:
    """Return each probe's exact top `k` by brute force, with members hashed into `n_cells` cells."""
    bucketed = members.withColumn("cell", pmod(xxhash64("id"), n_cells))
    probe_cells = probes.withColumn(
        "cell", explode(expr(f"sequence(0L, {n_cells - 1}L)"))
    )
    exclusions = (
        None
        if excluded is None
        else materialize(_exclusions_by_cell(excluded, bucketed), "exclusions")
    )
    return _top(_search(probe_cells, bucketed, k, exclusions), k)


def _limit_duplicate_vectors(
    members: DataFrame, count: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Keep `count` duplicates of each vector, plus the most that any single probe excludes.

    Ties go to the lower id, so further duplicates could never be selected.
    """
    if excluded is None:
        return rank_top_k(members, ["id"], count, group=["vector"])
    hashed = members.select(
        "id", "vector", xxhash64("vector").alias("kind"), lit(1).alias("n")
    )
    over_limit = materialize(
        hashed.groupBy("kind").count().filter(col("count") > count), "copies"
    )
    if over_limit.isEmpty():
        return members
    excluded_hashes = lookup(
        excluded, hashed.selectExpr("id AS member", "kind"), "member", "inner"
    )
    max_excluded = (
        excluded_hashes.groupBy("kind", "probe")
        .count()
        .groupBy("kind")
        .agg(F.max("count").alias("most"))
    )
    numbered = running_totals(hashed, ["id"], ["n"], group=["kind"])
    numbered = lookup(numbered, materialize(max_excluded, "copies"), "kind")
    return numbered.filter(col("n_so_far") <= count + zeroifnull("most"))


def _union_points(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Union probes and members, deduplicating so that a point with both roles is routed once."""
    tagged = probes.selectExpr("id", "vector", "true AS is_probe", "false AS is_member")
    tagged = tagged.union(members.selectExpr("id", "vector", "false", "true"))
    flags = (bool_or(role).alias(role) for role in ("is_probe", "is_member"))
    points = tagged.groupBy("id", "vector").agg(*flags)
    # Add a surrogate key, since a probe and a member (e.g. a user and a product) may share an id.
    return materialize(
        points.withColumn("point", monotonically_increasing_id()), "points"
    )


def _assign_cells(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the probes with their nearest `cells`, and the members with their assigned `cell`."""
    routed = _route(points)
    queries = routed.filter("is_probe").select("id", "vector", "cells")
    return queries, routed.filter("is_member").select("id", "vector", _nearest_cell())


def _exclusions_by_cell(excluded: DataFrame, filed: DataFrame) -> DataFrame:
    """Group each probe's excluded members by cell, which limits each list to the cell's size."""
    with_cells = lookup(
        excluded, filed.selectExpr("id AS member", "cell"), "member", "inner"
    )
    exclusions = with_cells.groupBy("probe", "cell").agg(collect_set("member"))
    return exclusions.toDF("id", "cell", "skip")


def _search(
    visits: DataFrame, filed: DataFrame, k: int, skips: DataFrame | None = None
) -> DataFrame:
    if skips is None:
        return _top_k_in_cells(visits.withColumn("skip", array("id")), filed, k)
    return _top_k_in_cells(visits.join(skips, ["id", "cell"], "left"), filed, k)


def _with_score_thresholds(probes: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    thresholds = matches.filter(col("position") == k).selectExpr(
        "probe AS id", "similarity AS bar"
    )
    return probes.join(thresholds, "id", "left")


def _nearest_cell() -> Column:
    return get("cells", 0).alias("cell")


def _top(matches: DataFrame, k: int) -> DataFrame:
    return rank_top_k(
        matches, [round_score("similarity").desc(), "member"], k, group=["probe"]
    )


def _route(points: DataFrame) -> DataFrame:
    """Add `cells`, each point's nearest leaders, using progressively larger samples of the members.

    The samples are nested, and each level searches only the children of the nearest leaders from
    the level above, so the leaders never need to be collected in one place.
    """
    n_members, min_id = (
        points.filter("is_member").agg(F.count("*"), F.min("id")).first()
    )
    level_sizes = [max(n_members / CELL_SIZE, 1)]
    while level_sizes[0] > 8 * FAN_OUT:
        level_sizes.insert(0, level_sizes[0] / FAN_OUT)

    uniform_hash = xxhash64("id") / float(2**64) + 0.5
    routed = points.withColumn("cells", array(lit(0)))
    for n_cells in level_sizes:
        is_sampled = (uniform_hash * n_members < n_cells) | (col("id") == lit(min_id))
        leaders = routed.filter(col("is_member") & is_sampled)
        # This growth rate keeps recall stable as the cell count rises (measured in 20 dimensions).
        n_probed = max(MIN_CELLS_PROBED, math.ceil(0.3 * math.log2(n_cells) ** 2))
        nearest = _top_k_in_cells(
            routed.selectExpr("point AS id", "vector", "explode(cells) AS cell"),
            leaders.select("id", direction("vector").alias("vector"), _nearest_cell()),
            n_probed,
        )
        ranked_ids = sort_array(collect_list(struct("position", "member")))["member"]
        cells = (
            _top(nearest, n_probed)
            .groupBy("probe")
            .agg(ranked_ids)
            .toDF("point", "cells")
        )
        routed = materialize(points.join(cells, "point"), "routes")
    return routed


def _top_k_in_cells(probes: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Return each probe row's top `k` members per tile of its `cell`, possibly with a few extras.

    Probes may have a minimum score threshold (`bar`) and an array of excluded members (`skip`).
    """

    def column_or_default(name: str, default: Column) -> Column:
        return coalesce(name, default) if name in probes.columns else default

    common_cols = [col("cell").cast("long"), col("id").cast("long"), "vector"]
    probe_tiles, member_tiles = tile_groups(
        probes.select(
            *common_cols,
            column_or_default("bar", lit(-math.inf)).alias("bar"),
            column_or_default("skip", array()).cast("array<long>").alias("skip"),
        ),
        members.select(*common_cols),
        "cell",
        ("id", "id"),
        TILE_SIZES,
    )
    tiles = probe_tiles.unionByName(member_tiles, allowMissingColumns=True).groupBy(
        "cell", *TILE_COLUMNS
    )
    return tiles.applyInArrow(
        _make_tile_search(k), "probe long, member long, similarity double"
    )


def _make_tile_search(k: int) -> Callable[[pa.Table], pa.Table]:
    """Build the Arrow function that searches one tile, where rows with a null `bar` are members."""
    tolerance = 10.0**-SCORE_DECIMALS
    scores_per_batch = SCORES_PER_STEP
    schema = pa.schema(
        {"probe": pa.int64(), "member": pa.int64(), "similarity": pa.float64()}
    )

    def select_candidates(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of up to `2 * k` scores per row, covering the top `k` above its threshold."""
        width = scores.shape[1]
        if width >= 4 * k and np.isneginf(thresholds).any():
            # The k-th largest of a row's chunk maxima is a lower bound on its k-th best score.
            maxima = np.maximum.reduceat(
                scores, np.arange(0, width, width // (4 * k)), axis=1
            )
            thresholds = np.maximum(thresholds, np.partition(maxima, -k, axis=1)[:, -k])
        mask = scores > thresholds[:, None] - tolerance
        over_limit = np.count_nonzero(mask, axis=1) > 2 * k
        if over_limit.any():
            # Rank by rounded score, with a fractional offset that breaks ties by lower id.
            ranks = np.rint(scores[over_limit] / tolerance) - np.arange(width) / width
            mask[over_limit] = ranks >= np.partition(ranks, -k, axis=1)[:, -k, None]
        return mask

    def search(tile: pa.Table) -> pa.Table:
        probes, members = tile.filter(tile["bar"].is_valid()), tile.filter(
            tile["bar"].is_null()
        )
        if not probes.num_rows or not members.num_rows:
            return schema.empty_table()
        members = members.sort_by("id")
        probe_ids = probes["id"].to_numpy()
        member_ids = members["id"].to_numpy()
        probe_matrix, member_matrix = (
            pc.list_flatten(side["vector"]).to_numpy().reshape(side.num_rows, -1)
            for side in (probes, members)
        )
        # Score matrix indices of the excluded pairs, sorted by row.
        exclusions = probes["skip"].combine_chunks()
        member_indices = pc.index_in(pc.list_flatten(exclusions), members["id"])
        skip_rows = (
            pc.list_parent_indices(exclusions)
            .filter(member_indices.is_valid())
            .to_numpy()
        )
        skip_cols = member_indices.drop_null().to_numpy()

        results = []
        thresholds = probes["bar"].to_numpy()
        batch_size = max(1, scores_per_batch // len(member_matrix))
        for start in range(0, len(probe_matrix), batch_size):
            scores = probe_matrix[start : start + batch_size] @ member_matrix.T
            in_batch = slice(*np.searchsorted(skip_rows, [start, start + batch_size]))
            scores[skip_rows[in_batch] - start, skip_cols[in_batch]] = -np.inf
            mask = select_candidates(scores, thresholds[start : start + batch_size])
            rows, cols = np.divmod(np.flatnonzero(mask), len(member_matrix))
            matches = [probe_ids[start + rows], member_ids[cols], scores[rows, cols]]
            results.append(pa.table(matches, schema=schema))
        return pa.concat_tables(results).combine_chunks()

    return search
