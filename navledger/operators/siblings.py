"""Correlations between sibling schemes, i.e. those in one family (fund house and category).

Each pair is correlated over its own common dates, so exact results require pairwise comparison.
To avoid a self-join on returns, each family is sorted by first date and split into blocks with a
fixed number of series. Two blocks form a tile only if their date ranges overlap long enough, and
one task computes a tile with a few matrix products. Memory per task is bounded by the block size
and the date range, regardless of family size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from navledger.operators.components import find_connected_components
from navledger.operators.joins import join_lookup
from navledger.operators.ranks import top_n_per_group, with_positions
from navledger.session import materialize, register_module_by_value

register_module_by_value(__name__)

FAMILY = ["fund_house", "scheme_category"]
BLOCK_SIZE = 256

_TILE = [*FAMILY, "earlier", "later"]
_PAIRS = "code_a BIGINT, code_b BIGINT, common_days BIGINT, correlation DOUBLE"
# Round correlations to this many digits when ranking, so floating-point error does not break ties.
_DIGITS = 9

# A ratio of centred to raw sum of squares below this indicates catastrophic cancellation, so the
# pair is recomputed directly.
_CANCELLATION = 1e-5


def compute_sibling_correlations(
    returns: DataFrame, metadata: DataFrame, min_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the Pearson correlation of siblings sharing at least ``min_days`` return dates."""
    series = _materialize_series(returns, min_days)
    blocks = _assign_blocks(_get_family_members(series, metadata), block_size)
    tiles = _filled(_pair_overlapping_blocks(blocks, min_days), blocks, series)
    return tiles.applyInArrow(lambda tile: _correlate_tile(tile, min_days), _PAIRS)


def find_correlated_groups(
    returns: DataFrame,
    metadata: DataFrame,
    min_days: int,
    min_correlation: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each scheme to its connected component of highly correlated siblings.

    Pairs are never shuffled: a tile emits at most one edge per series. Three optimisations prune
    tiles without changing the result. Constant series have no edges and are excluded. Identical
    series are deduplicated before comparison. Adjacent blocks are processed first, and a tile is
    skipped if both of its blocks are then entirely in the same component.
    """
    series = _materialize_series(returns, min_days)
    members = _get_family_members(series.where(~col("is_flat")), metadata)
    dedup_keys = [*FAMILY, "digest"]
    canonical_codes = materialize(
        members.groupBy(*dedup_keys).agg(F.min("scheme_code").alias("lower")), "twins"
    )
    members = join_lookup(members, canonical_codes, dedup_keys)
    is_canonical = col("scheme_code") == col("lower")
    blocks = _assign_blocks(members.where(is_canonical).drop("lower"), block_size)

    def compute_edges(tiles: DataFrame) -> DataFrame:
        return _filled(tiles, blocks, series).applyInArrow(
            lambda tile: _build_spanning_edges(
                _correlate_tile(tile, min_days), min_correlation
            ),
            "node BIGINT, lower BIGINT",
        )

    duplicates = members.where(~is_canonical).select(
        col("scheme_code").alias("node"), "lower"
    )
    components = find_connected_components(
        duplicates.union(
            compute_edges(_pair_overlapping_blocks(blocks, min_days, reach=1))
        )
    )
    if not blocks.where(col("block") > 1).isEmpty():
        unresolved_tiles = _filter_unresolved_tiles(
            _pair_overlapping_blocks(blocks, min_days), blocks, components
        )
        components = find_connected_components(
            components.union(compute_edges(unresolved_tiles))
        )

    assignments = components.toDF("scheme_code", "group_code")
    sizes = assignments.groupBy("group_code").agg(
        (F.count("*") + 1).alias("group_size")
    )
    groups = metadata.join(assignments, "scheme_code", "left").select(
        "scheme_code", coalesce("group_code", "scheme_code").alias("group_code")
    )
    return join_lookup(
        groups, materialize(sizes, "group-sizes"), ["group_code"], "left"
    ).select(
        "scheme_code", "group_code", coalesce("group_size", lit(1)).alias("group_size")
    )


def find_most_correlated_siblings(
    returns: DataFrame,
    metadata: DataFrame,
    min_days: int,
    count: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each scheme's ``count`` most correlated siblings, breaking ties by lowest code.

    Every pair with enough common days belongs to exactly one tile, so the search is exact and its
    cost is quadratic in the number of siblings with overlapping date ranges. A tile emits only the
    top ``count`` pairs per series. Constant series have undefined correlation and are excluded.
    """
    series = _materialize_series(returns, min_days)
    blocks = _assign_blocks(
        _get_family_members(series.where(~col("is_flat")), metadata), block_size
    )
    pairs = (
        _filled(_pair_overlapping_blocks(blocks, min_days), blocks, series)
        .applyInArrow(
            lambda tile: _select_top_pairs(_correlate_tile(tile, min_days), count),
            _PAIRS,
        )
        .withColumnsRenamed({"code_a": "scheme_code", "code_b": "sibling_code"})
    )
    order_by = [F.round("correlation", _DIGITS).desc(), "sibling_code"]
    return top_n_per_group(pairs, ["scheme_code"], order_by, count).select(
        "scheme_code", "place", "sibling_code", "common_days", "correlation"
    )


def _materialize_series(returns: DataFrame, min_days: int) -> DataFrame:
    """Materialize series of at least ``min_days`` returns as arrays, with date range and hash."""
    point = struct(unix_date("nav_date").alias("day"), "day_return")
    series = (
        returns.groupBy("scheme_code")
        .agg(sort_array(collect_list(point)).alias("series"))
        .where(size("series") >= min_days)
        .select(
            "scheme_code",
            "series.day",
            "series.day_return",
            array_min("series.day").alias("first_day"),
            array_max("series.day").alias("last_day"),
            (array_min("series.day_return") == array_max("series.day_return")).alias(
                "is_flat"
            ),
            struct(xxhash64("series"), F.hash("series")).alias("digest"),
        )
    )
    return materialize(series, "return-series")


def _get_family_members(series: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the series with non-null family keys, without their arrays, for tile planning."""
    families = metadata.select("scheme_code", *FAMILY).dropna()
    return materialize(
        series.drop("day", "day_return").join(families, "scheme_code"), "siblings"
    )


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Add each member's ``block`` and its family's ``last_block``; drop single-member families."""
    max_family_size = (
        members.groupBy(*FAMILY).count().agg(F.max("count")).first()[0] or 0
    )
    numbered = with_positions(
        members, FAMILY, ["first_day", "scheme_code"], max_family_size
    )
    blocks = numbered.where(col("group_size") > 1).withColumns(
        {
            "block": floor(col("position") / block_size),
            "last_block": floor((col("group_size") - 1) / block_size),
        }
    )
    return materialize(blocks, "sibling-blocks")


def _pair_overlapping_blocks(
    blocks: DataFrame, min_days: int, reach: int | None = None
) -> DataFrame:
    """Build tiles from ``earlier`` and ``later`` blocks that can share at least ``min_days`` days.

    A block may be paired with itself. If given, ``reach`` limits the distance between the blocks.
    """
    ranges = blocks.groupBy(*FAMILY, "block", "last_block").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
    max_later_block = least("last_block", col("block") + lit(reach))
    earlier = ranges.select(
        *FAMILY,
        col("block").alias("earlier"),
        "last_day",
        explode(sequence("block", max_later_block)).alias("later"),
    )
    return (
        earlier.join(
            ranges.selectExpr(*FAMILY, "block AS later", "first_day"),
            [*FAMILY, "later"],
        )
        .where(col("last_day") - col("first_day") + 1 >= min_days)
        .select(*_TILE)
    )


def _filter_unresolved_tiles(
    tiles: DataFrame, blocks: DataFrame, components: DataFrame
) -> DataFrame:
    """Keep tiles of distinct, non-adjacent blocks that are not yet entirely in one component."""
    component = coalesce("lower", "scheme_code")
    block_components = (
        blocks.join(components, col("scheme_code") == col("node"), "left")
        .groupBy(*FAMILY, "block")
        .agg(
            when(F.min(component) == F.max(component), F.min(component)).alias(
                "only_group"
            )
        )
    )
    block_components = materialize(block_components, "block-groups")
    tiles = tiles.where(col("later") > col("earlier") + 1)
    for side in ("earlier", "later"):
        tiles = tiles.join(
            block_components.toDF(*FAMILY, side, f"{side}_group"), [*FAMILY, side]
        )
    is_resolved = (col("earlier_group") == col("later_group")).eqNullSafe(True)
    return tiles.where(~is_resolved).select(*_TILE)


def _filled(tiles: DataFrame, blocks: DataFrame, series: DataFrame) -> GroupedData:
    """Join tiles to their series and group by tile. Joining on scheme code avoids skew."""
    return (
        tiles.withColumn("block", explode(array_distinct(array("earlier", "later"))))
        .join(blocks.select("scheme_code", *FAMILY, "block"), [*FAMILY, "block"])
        .join(
            series.select("scheme_code", "day", "day_return").hint("merge"),
            "scheme_code",
        )
        .groupBy(*_TILE)
    )


def _build_return_matrix(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Build a scheme-by-day matrix over the days common to both sides. Missing returns are NaN."""
    day_arrays = tile["day"].combine_chunks()
    rows = np.repeat(np.arange(len(tile)), day_arrays.value_lengths().to_numpy())
    days = day_arrays.flatten().to_numpy()
    returns = tile["day_return"].combine_chunks().flatten().to_numpy()

    common_days = np.intersect1d(days[np.isin(rows, left)], days[np.isin(rows, right)])
    is_common = np.isin(days, common_days)
    matrix = np.full((len(tile), len(common_days)), np.nan)
    matrix[rows[is_common], np.searchsorted(common_days, days[is_common])] = returns[
        is_common
    ]
    return matrix


def _pearson_correlation(x: np.ndarray, y: np.ndarray) -> float:
    is_common = ~(np.isnan(x) | np.isnan(y))
    x, y = x[is_common], y[is_common]
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    return np.corrcoef(x, y)[0, 1]


def _correlate_tile(tile: pa.Table, min_days: int) -> pa.Table:
    """Correlate the pairs across a tile's two blocks, or within the block if it has only one."""
    codes = tile["scheme_code"].to_numpy()
    block = tile["block"].to_numpy()
    left = np.flatnonzero(block == block.min())
    right = np.flatnonzero(block == block.max())

    matrix = _build_return_matrix(tile, left, right)
    present = ~np.isnan(matrix)
    means = np.nansum(matrix, axis=1) / np.maximum(present.sum(axis=1), 1)
    centred = np.where(present, matrix - means[:, None], 0.0)
    x, y = centred[left], centred[right]
    has_x = present[left].astype(float)
    has_y = present[right].astype(float)

    overlap_counts = has_x @ has_y.T
    mask = overlap_counts >= min_days
    if block.min() == block.max():
        mask = np.triu(mask, 1)
    n_days = overlap_counts[mask]
    sum_x = (x @ has_y.T)[mask]
    sum_y = (has_x @ y.T)[mask]
    sum_sq_x = (x**2 @ has_y.T)[mask]
    sum_sq_y = (has_x @ y.T**2)[mask]
    sq_dev_x = sum_sq_x - sum_x**2 / n_days
    sq_dev_y = sum_sq_y - sum_y**2 / n_days
    with np.errstate(invalid="ignore", divide="ignore"):
        correlation = ((x @ y.T)[mask] - sum_x * sum_y / n_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    left_indices, right_indices = np.nonzero(mask)
    a, b = left[left_indices], right[right_indices]
    is_stable = (sq_dev_x > _CANCELLATION * sum_sq_x) & (
        sq_dev_y > _CANCELLATION * sum_sq_y
    )
    max_returns = matrix.max(axis=1, where=present, initial=-np.inf)
    is_constant = max_returns == matrix.min(axis=1, where=present, initial=np.inf)
    correlation[is_constant[a] | is_constant[b]] = np.nan
    for pair in np.flatnonzero(~(is_stable | is_constant[a] | is_constant[b])):
        correlation[pair] = _pearson_correlation(matrix[a[pair]], matrix[b[pair]])
    return pa.table(
        {
            "code_a": np.minimum(codes[a], codes[b]),
            "code_b": np.maximum(codes[a], codes[b]),
            "common_days": n_days.astype(np.int64),
            "correlation": pa.array(np.clip(correlation, -1, 1), from_pandas=True),
        }
    )


def _select_top_pairs(pairs: pa.Table, count: int) -> pa.Table:
    """Select each scheme's ``count`` most correlated pairs, with that scheme as ``code_a``."""
    pairs = pairs.drop_null()
    swapped = pairs.rename_columns({"code_a": "code_b", "code_b": "code_a"})
    pairs = pa.concat_tables([pairs, swapped.select(pairs.column_names)])
    codes, sibling_codes, _, correlation = (
        column.to_numpy() for column in pairs.columns
    )
    order = np.lexsort((sibling_codes, -correlation.round(_DIGITS), codes))
    rank = np.arange(len(order)) - np.searchsorted(codes[order], codes[order])
    return pairs.take(order[rank < count])


def _build_spanning_edges(pairs: pa.Table, min_correlation: float) -> pa.Table:
    """Link each scheme to the lowest code in its component of a tile's highly correlated pairs."""
    is_edge = pairs["correlation"].to_numpy() >= min_correlation
    endpoints = np.stack(
        [pairs["code_a"].to_numpy()[is_edge], pairs["code_b"].to_numpy()[is_edge]]
    )
    codes = np.unique(endpoints)
    a, b = np.searchsorted(codes, endpoints)
    labels = np.arange(len(codes))
    while (labels[a] != labels[b]).any():
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
        labels = labels[labels]
    is_non_root = codes[labels] != codes
    return pa.table({"node": codes[is_non_root], "lower": codes[labels][is_non_root]})
