"""Price-based models: clustering, PCA, trend forecasting, classification and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from navledger.defaults import AS_OF, LOOKBACK_DAYS
from navledger.operators.anomalies import score_anomalies
from navledger.operators.category_model import predict_categories
from navledger.operators.prices import (
    daily_prices,
    filter_date_range,
    get_lookback_start,
)
from navledger.operators.profiles import (
    fit_k_means,
    build_monthly_profiles,
    compute_pca_exposures,
)
from navledger.operators.trends import forecast_trends
from navledger.sources.tables import read_table


def cluster_schemes(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year, num_clusters: int = 8
) -> DataFrame:
    """Cluster schemes by a year's monthly returns using k-means, ignoring declared categories."""
    return fit_k_means(
        build_monthly_profiles(read_table(spark, data_dir, "nav_history"), year),
        num_clusters,
    )


def return_factors(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year, num_factors: int = 3
) -> DataFrame:
    """Compute each scheme's exposure to the top principal components of monthly returns."""
    profiles = build_monthly_profiles(read_table(spark, data_dir, "nav_history"), year)
    return compute_pca_exposures(profiles, num_factors)


def forecast_nav_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    min_train_days: int = 30,
) -> DataFrame:
    """Fit each scheme's growth trend over the lookback, and test it on the month of ``as_of``.

    That month is held out of the training data.
    """
    nav_history = read_table(spark, data_dir, "nav_history")
    prices = daily_prices(
        filter_date_range(nav_history, get_lookback_start(as_of, lookback_days), as_of)
    )
    return forecast_trends(prices, as_of.replace(day=1), min_train_days)


def predict_scheme_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scheme's category to impute missing labels and identify suspect ones.

    The ``test`` split is held out of training, so it can be used to evaluate accuracy.
    """
    prices = daily_prices(read_table(spark, data_dir, "nav_history"))
    return predict_categories(prices, read_table(spark, data_dir, "scheme_metadata"))


def score_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each price, based on how its scheme tracks its peers."""
    nav_history = read_table(spark, data_dir, "nav_history")
    return score_anomalies(nav_history, read_table(spark, data_dir, "scheme_metadata"))
