"""Price anomaly scoring, based on how each scheme's returns track those of its category.

The model is ``log return = beta * peer return + drift * days + noise``. It is fitted per scheme
with outlier returns excluded, so anomalies do not bias the fit. An incorrect price produces two
consecutive large residuals of opposite sign; a unit change or a payout produces a single one that
is not reversed.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    greatest,
    lag,
    lead,
    lit,
    log,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from navledger.defaults import JUMP_FACTOR
from navledger.operators.peers import CATEGORY_DAY, compute_category_sizes
from navledger.operators.prices import (
    MAX_DAILY_GAP_DAYS,
    scheme_date_window,
    daily_prices,
    with_previous_price,
)

MIN_PEERS = 3
# A residual of this multiple of the noise level scores 0.5. A lasting level shift may be a payout
# or real news, so it has a higher threshold.
ANOMALY_THRESHOLD = 10.0
SHIFT_THRESHOLD = 50.0

# Returns beyond this multiple of a scheme's typical absolute return are excluded from the fit.
_OUTLIER_MULTIPLE = 12.0
# Prices have about four decimal places, so smaller returns are rounding noise.
_MIN_NOISE = 1e-4
# Prior on daily noise for schemes with few prices; its weight decays with more observations.
_PRIOR_NOISE = 0.01
# The mean of sqrt(|z|) for a standard normal z.
_MEAN_ROOT_OF_NORMAL = 0.822
_PEER_MEDIAN_ACCURACY = 200


def compute_peer_levels(returns: DataFrame) -> DataFrame:
    """Return the cumulative sum of median daily log returns for each category and price date."""
    daily_return = when(col("gap_days") <= MAX_DAILY_GAP_DAYS, col("move"))
    median = percentile_approx(daily_return, 0.5, _PEER_MEDIAN_ACCURACY)
    cumulative_window = Window.partitionBy("scheme_category").orderBy("nav_date")
    return (
        returns.filter(col("scheme_category") != "")
        .groupBy(*CATEGORY_DAY)
        .agg(
            when(count(daily_return) >= MIN_PEERS, median)
            .otherwise(0.0)
            .alias("peer_move")
        )
        .select(
            *CATEGORY_DAY,
            F.sum("peer_move").over(cumulative_window).alias("peer_level")
        )
    )


def score_anomalies(nav_history: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each price with its ``expected_nav``, ``anomaly_score`` (0 to 1) and ``finding``.

    The finding is ``normal`` for scores below 0.5. Otherwise it is ``slip`` if the next price
    reverses the change, ``shift`` if it does not, and ``unconfirmed`` at either end of a
    series. Schemes without peers are scored against their own history only.
    """
    returns = (
        with_previous_price(daily_prices(nav_history))
        .withColumn("move", log("nav") - log("previous_nav"))
        .join(metadata.select("scheme_code", "scheme_category"), "scheme_code", "left")
    )
    n_days = (
        nav_history.agg(datediff(F.max("nav_date"), F.min("nav_date")) + 1).first()[0]
        or 0
    )
    peer_levels = compute_category_sizes(metadata).broadcast_if_small(
        compute_peer_levels(returns), n_days
    )
    with_peers = returns.join(peer_levels, CATEGORY_DAY, "left").withColumn(
        "peer_move",
        coalesce(
            col("peer_level") - lag("peer_level").over(scheme_date_window()), lit(0)
        ),
    )
    return _score_residuals(_with_residuals(with_peers))


def _with_residuals(returns: DataFrame) -> DataFrame:
    """Fit the model per scheme, and add each return's ``residual`` and ``noise`` level."""
    scheme_window = scheme_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    log_return = col("move")
    peer_return = col("peer_move")
    gap_days = col("gap_days")

    def sum_inliers(value: Column) -> Column:
        return F.sum(when(col("is_ordinary"), value).otherwise(0.0)).over(scheme_window)

    log_magnitude = log(F.abs(log_return) / sqrt(gap_days) + _MIN_NOISE)
    is_inlier = (
        exp(log_magnitude - avg(log_magnitude).over(scheme_window)) <= _OUTLIER_MULTIPLE
    )
    beta = try_divide(
        sum_inliers(log_return * peer_return), sum_inliers(peer_return * peer_return)
    )
    drift = sum_inliers(col("own_move")) / (sum_inliers(gap_days) + 1)

    # Average square roots rather than squares, so remaining outliers do not inflate the noise.
    smoothed_count = sum_inliers(lit(1.0)) + 1
    mean_root = sum_inliers(sqrt(F.abs("residual") / sqrt(gap_days))) / smoothed_count
    daily_noise = (
        F.pow(mean_root / _MEAN_ROOT_OF_NORMAL, 2) + _PRIOR_NOISE / smoothed_count
    )
    return (
        returns.withColumn(
            "is_ordinary", is_inlier & (F.abs(log_return) < math.log(JUMP_FACTOR))
        )
        .withColumn("own_move", log_return - coalesce(beta, lit(0.0)) * peer_return)
        .withColumn("residual", col("own_move") - drift * gap_days)
        .withColumn("noise", greatest(daily_noise, lit(_MIN_NOISE)) * sqrt(gap_days))
    )


def _score_residuals(residuals: DataFrame) -> DataFrame:
    """Estimate and score each price's error from its own and the adjacent residuals."""
    residual = col("residual")
    prev_residual = col("before")
    next_residual = col("after")

    def is_offset_by(other: Column) -> Column:
        return F.abs(residual + other) < F.abs(residual) / 2

    # The first price has no residual, so the next one is attributed to it, unless the second
    # price is a transient spike ("slip"). The price after a spike is treated as correct.
    is_first = residual.isNull()
    is_second = prev_residual.isNull() & residual.isNotNull()
    next_is_spike = lead("is_slip").over(scheme_date_window()).eqNullSafe(True)
    error = (
        when(is_first, when(~next_is_spike, -next_residual))
        .when(is_second & ~col("is_slip"), 0.0)
        .when(is_offset_by(prev_residual), residual + prev_residual)
        .otherwise(residual)
    )
    finding = (
        when(is_first | next_residual.isNull(), "unconfirmed")
        .when(col("is_slip"), "slip")
        .otherwise("shift")
    )
    noise = coalesce("noise", lead("noise").over(scheme_date_window()))
    threshold = when(finding == "shift", SHIFT_THRESHOLD).otherwise(ANOMALY_THRESHOLD)
    odds = col("odds")
    return (
        residuals.withColumns(
            {
                "before": lag(residual).over(scheme_date_window()),
                "after": lead(residual).over(scheme_date_window()),
            }
        )
        .withColumn("is_slip", is_offset_by(next_residual).eqNullSafe(True))
        .withColumns({"error": coalesce(error, lit(0.0)), "alarm": noise * threshold})
        .withColumn("odds", F.pow(coalesce(col("error") / col("alarm"), lit(0.0)), 4))
        .select(
            "scheme_code",
            "nav_date",
            "nav",
            (col("nav") * exp(-col("error"))).alias("expected_nav"),
            (odds / (1 + odds)).alias("anomaly_score"),
            when(odds >= 1, finding).otherwise("normal").alias("finding"),
        )
    )
