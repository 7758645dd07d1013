"""K-means clustering and PCA on scheme profiles, each a year of twelve monthly log returns.

Models are fitted with aggregations. Only a few hundred parameters are collected to the driver.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count_if,
    expr,
    from_json,
    get,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    sqrt,
    transform,
    trunc,
    zip_with,
)

from navledger.functions.finance import array_sum
from navledger.operators.prices import (
    filter_date_range,
    last_price,
    filter_valid_prices,
)
from navledger.operators.ranks import with_positions
from navledger.session import materialize

MONTHS = 12

# k-means converges once at most this fraction of schemes is closer to another cluster's centroid.
CONVERGENCE_THRESHOLD = 0.01
# Centroid coordinate for an empty cluster, chosen to be far from every profile.
_EMPTY_CLUSTER_SENTINEL = 1e9
_ROUNDING_TOLERANCE = 1e-24


def build_monthly_profiles(nav_history: DataFrame, year: int) -> DataFrame:
    """Return ``scheme_code, profile`` for schemes priced in every month from the prior December."""
    monthly_closes = (
        filter_date_range(
            filter_valid_prices(nav_history), date(year - 1, 12, 1), date(year, 12, 31)
        )
        .groupBy("scheme_code", trunc("nav_date", "month"))
        .agg(last_price().alias("close"))
        .groupBy("scheme_code")
        .agg(sort_array(collect_list("close"))["nav"].alias("closes"))
        .filter(size("closes") == MONTHS + 1)
    )
    log_returns = zip_with(
        F.slice("closes", 2, MONTHS),
        F.slice("closes", 1, MONTHS),
        lambda close, previous_close: log(close / previous_close),
    )
    return monthly_closes.select("scheme_code", log_returns.alias("profile"))


def _matrix_literal(matrix: np.ndarray) -> Column:
    """Encode a small matrix as one literal so Spark reuses generated code when values change."""
    return from_json(lit(str(matrix.tolist())), "ARRAY<ARRAY<DOUBLE>>")


def _squared_distances(centroids: np.ndarray) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return array_sum(zip_with("profile", centroid, lambda a, b: (a - b) * (a - b)))

    return transform(_matrix_literal(centroids), squared_distance)


def _compute_centroids(
    assignments: DataFrame, num_clusters: int
) -> tuple[np.ndarray, int]:
    """Return the centroid of each ``cluster_id`` and the total number of rows flagged ``moved``."""
    mean_profile = expr(
        f"array({', '.join(f'avg(profile[{m}])' for m in range(MONTHS))})"
    )
    cluster_stats = (
        assignments.groupBy("cluster_id").agg(mean_profile, count_if("moved")).collect()
    )
    centroids = np.full((num_clusters, MONTHS), _EMPTY_CLUSTER_SENTINEL)
    for cluster_id, centroid, _ in cluster_stats:
        centroids[cluster_id] = centroid
    return centroids, sum(num_reassigned for _, _, num_reassigned in cluster_stats)


def fit_k_means(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Fit k-means and return each scheme's ``cluster_id`` and ``distance`` to its centroid.

    Runs Lloyd's algorithm, initialised with equal-sized buckets of total annual return. Squared
    error never increases, so the result is never worse than those buckets. This initialisation is
    deterministic and, unlike distance-weighted random seeding, does not favour isolated outliers.
    """
    profiles = materialize(profiles, "profiles")
    num_profiles = profiles.count()
    ranked = with_positions(
        profiles, [], [array_sum(col("profile")), "scheme_code"], num_profiles
    )
    initial_cluster = expr(f"int({num_clusters} * position div group_size)")
    assignments = ranked.withColumns(
        {"cluster_id": initial_cluster, "moved": lit(False)}
    )
    centroids, _ = _compute_centroids(assignments, num_clusters)

    assigned_sq_dist = get("distances", "cluster_id")
    min_sq_dist = array_min("distances")
    reassignment_cols = {
        "cluster_id": (array_position(col("distances"), min_sq_dist) - 1).cast("int"),
        "moved": assigned_sq_dist - min_sq_dist > _ROUNDING_TOLERANCE,
    }
    while True:
        # A single pass checks the current clusters for convergence and computes the next centroids.
        distances = _squared_distances(centroids)
        scored = assignments.withColumn("distances", distances)
        centroids, num_reassigned = _compute_centroids(
            scored.withColumns(reassignment_cols), num_clusters
        )
        if num_reassigned <= CONVERGENCE_THRESHOLD * num_profiles:
            return scored.select(
                "scheme_code", "cluster_id", sqrt(assigned_sq_dist).alias("distance")
            )
        # Rebuild assignments from the profiles and one set of centroids so the plan does not grow.
        with_distances = profiles.withColumn("distances", distances)
        assignments = with_distances.withColumn(
            "cluster_id", reassignment_cols["cluster_id"]
        )


def compute_pca_exposures(profiles: DataFrame, num_factors: int) -> DataFrame:
    """Compute each scheme's ``exposure`` to the top principal components of the centred profiles.

    Each component's sign is chosen so that its largest-magnitude loading is positive. The result
    is empty unless there are more than ``num_factors`` distinct profiles.
    """
    profiles = materialize(profiles, "profiles")
    has_enough_profiles = (
        profiles.select("profile").distinct().limit(num_factors + 1).count()
        > num_factors
    )
    mean, covariance = (
        _compute_mean_and_covariance(profiles)
        if has_enough_profiles
        else (np.zeros(MONTHS), np.eye(MONTHS))
    )

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    explained_variance_ratios = np.maximum(
        eigenvalues[::-1][:num_factors], 0
    ) / np.trace(covariance)
    components = eigenvectors.T[::-1][:num_factors]
    dominant_loadings = components[
        np.arange(num_factors), np.abs(components).argmax(axis=1)
    ]
    components *= np.sign(dominant_loadings)[:, None]

    centred = zip_with(
        "profile", lit(mean), lambda value, month_mean: value - month_mean
    )
    exposure = array_sum(zip_with(centred, "component", lambda a, b: a * b))
    return (
        profiles.filter(lit(has_enough_profiles))
        .select(
            "*", posexplode(_matrix_literal(components)).alias("index", "component")
        )
        .select(
            "scheme_code",
            (col("index") + 1).alias("factor"),
            exposure.alias("exposure"),
            get(lit(explained_variance_ratios), "index").alias("variance_share"),
        )
    )


def _compute_mean_and_covariance(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the profiles' mean vector and covariance matrix, one matrix row per month group."""
    covariances = ", ".join(f"covar_samp(value, profile[{m}])" for m in range(MONTHS))
    stats = sorted(
        profiles.select("profile", posexplode("profile").alias("month", "value"))
        .groupBy("month")
        .agg(
            avg("value").alias("mean"),
            expr(f"array({covariances})").alias("covariances"),
        )
        .collect()
    )
    return np.array([row.mean for row in stats]), np.array(
        [row.covariances for row in stats]
    )
