"""Match a fund's direct and regular plans by name and compare their growth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    ceil,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    xxhash64,
)

from navledger.functions.evaluation import evaluate_once
from navledger.functions.names import tokenize_scheme_name
from navledger.session import materialize

FUND_KEY = ["fund_house", "stem"]
PLAN_WORDS = ("direct", "regular")

# A fund with more plans of one type than this is salted across multiple tasks.
PLANS_PER_SALT_BUCKET = 64


def parse_plan_names(metadata: DataFrame) -> DataFrame:
    """Extract ``is_direct`` and the name ``stem`` for schemes that name exactly one plan type."""
    tokens = col("words")
    is_direct, is_regular = (array_contains(tokens, word) for word in PLAN_WORDS)
    stem = array_join(F.filter(tokens, lambda token: ~token.isin(*PLAN_WORDS)), " ")
    return (
        metadata.withColumn(
            "words", evaluate_once(tokenize_scheme_name(col("scheme_name")))
        )
        .filter(col("fund_house").isNotNull() & (is_direct != is_regular))
        .select(
            "scheme_code",
            "fund_house",
            stem.alias("stem"),
            is_direct.alias("is_direct"),
        )
        .filter(col("stem") != "")
    )


def compare_plan_growth(
    prices: DataFrame, metadata: DataFrame, plans_per_share: int = PLANS_PER_SALT_BUCKET
) -> DataFrame:
    """Compare growth for each direct/regular plan pair of a fund over their common dates.

    Price series are collected into arrays, so the join reads one row per plan instead of one per
    date. Both sides are salted according to the number of plans that share the fund's name.
    """
    plans = parse_plan_names(metadata)
    salt_counts = plans.groupBy(*FUND_KEY).agg(
        ceil(count_if("is_direct") / plans_per_share).alias("direct_shares"),
        ceil(count_if(~col("is_direct")) / plans_per_share).alias("regular_shares"),
    )
    matched_plans = plans.join(
        salt_counts.filter("direct_shares > 0 AND regular_shares > 0"), FUND_KEY
    )
    series = materialize(
        prices.groupBy("scheme_code")
        .agg(collect_list(struct("nav_date", "nav")).alias("series"))
        .join(matched_plans, "scheme_code"),
        "plan-series",
    )

    def salt_plans(plan_type: str, other_type: str) -> DataFrame:
        return series.filter(col("is_direct") == (plan_type == "direct")).select(
            *FUND_KEY,
            col("scheme_code").alias(f"{plan_type}_code"),
            col("series.nav_date").alias(f"{plan_type}_dates"),
            col("series.nav").alias(f"{plan_type}_navs"),
            pmod(xxhash64("scheme_code"), col(f"{plan_type}_shares")).alias(
                f"{plan_type}_share"
            ),
            explode(sequence(lit(0), col(f"{other_type}_shares") - 1)).alias(
                f"{other_type}_share"
            ),
        )

    def compute_growth(plan_type: str) -> Column:
        def get_price(date_col: str) -> Column:
            index = array_position(col(f"{plan_type}_dates"), col(date_col)).cast("int")
            return element_at(f"{plan_type}_navs", index)

        return (get_price("end_date") / get_price("start_date")).alias(
            f"{plan_type}_growth"
        )

    return (
        salt_plans("direct", "regular")
        .join(
            salt_plans("regular", "direct").hint("merge"),
            [*FUND_KEY, "direct_share", "regular_share"],
        )
        .withColumn(
            "common", evaluate_once(array_intersect("direct_dates", "regular_dates"))
        )
        .filter(size("common") >= 2)
        .withColumns(
            {"start_date": array_min("common"), "end_date": array_max("common")}
        )
        .select(
            "direct_code",
            "regular_code",
            "start_date",
            "end_date",
            *map(compute_growth, PLAN_WORDS),
        )
        .withColumn("growth_ratio", try_divide("direct_growth", "regular_growth"))
    )
