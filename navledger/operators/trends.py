"""Exponential growth trends, fitted per scheme by least squares on log prices."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    datediff,
    exp,
    inline,
    lit,
    log,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from navledger.functions.finance import DAYS_PER_YEAR


def forecast_trends(
    prices: DataFrame, test_start: date, min_train_days: int
) -> DataFrame:
    """Fit a trend per scheme on prices before ``test_start`` and forecast the remaining prices.

    A single aggregation fits the regression and collects the held-out prices, at most one per day.
    """
    is_train = col("nav_date") < test_start
    day_offset = datediff("nav_date", lit(test_start))
    log_nav = when(is_train, log("nav"))
    fits = prices.groupBy("scheme_code").agg(
        regr_slope(log_nav, when(is_train, day_offset)).alias("slope"),
        regr_intercept(log_nav, when(is_train, day_offset)).alias("intercept"),
        count_if(is_train).alias("train_days"),
        collect_list(when(~is_train, struct("nav_date", "nav"))).alias("held_out"),
    )
    return (
        fits.filter(col("train_days") >= min_train_days)
        .select("*", inline("held_out"))
        .select(
            "scheme_code",
            "nav_date",
            "nav",
            exp(col("intercept") + col("slope") * day_offset).alias("forecast_nav"),
            exp(col("slope") * DAYS_PER_YEAR).alias("annual_growth"),
            "train_days",
        )
    )
