"""Naive Bayes classifier that predicts a scheme's category from name, type and price features.

Training is a single count by feature and label, and scoring is a single join. Counts are exact, so
the model does not depend on partitioning or row order.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    floor,
    lit,
    log,
    log10,
    min_by,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from navledger.defaults import JUMP_FACTOR
from navledger.functions.names import tokenize_scheme_name
from navledger.operators.joins import join_lookup
from navledger.operators.prices import with_previous_price
from navledger.session import materialize

HOLDOUT_MODULUS = 5
SMOOTHING = 0.05

# Avoids log(0) when the price is unchanged.
_MIN_DAILY_MOVE = 1e-5
# Every scheme has this feature, so all labels are scored even if a scheme has no other features.
_CONSTANT_FEATURE = "scheme"


def with_data_split(metadata: DataFrame) -> DataFrame:
    """Add ``data_split``: ``unlabelled``, ``test`` (labelled, code divisible by 5) or ``train``."""
    is_labelled = coalesce(col("scheme_category") != "", lit(False))
    split = (
        when(~is_labelled, "unlabelled")
        .when(col("scheme_code") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return metadata.withColumn("data_split", split)


def compute_price_features(prices: DataFrame) -> DataFrame:
    """Compute each scheme's log volatility, fraction of negative returns and log price level."""
    return (
        with_previous_price(prices)
        .withColumn("move", log(col("nav") / col("previous_nav")))
        .filter(F.abs("move") < math.log(JUMP_FACTOR))
        .groupBy("scheme_code")
        .agg(
            avg(log(F.abs("move") / sqrt("gap_days") + _MIN_DAILY_MOVE)).alias("swing"),
            avg((col("move") < 0).cast("int")).alias("falls"),
            log10(min_by("nav", "nav_date")).alias("level"),
        )
    )


def scheme_features() -> Column:
    """Build an array of distinct features from metadata and :func:`compute_price_features` columns.

    Numeric features are binned. Volatility (``swing``) is the most predictive, so it is assigned
    to three overlapping bins.
    """

    def encode_feature(prefix: str, value: Column) -> Column:
        return concat(lit(f"{prefix}:"), value.cast("string"))

    name_features = transform(
        tokenize_scheme_name(coalesce("scheme_name", lit(""))),
        lambda token: when(token.rlike("[a-z]"), encode_feature("word", token)),
    )
    base_features = array(
        lit(_CONSTANT_FEATURE),
        encode_feature("type", col("scheme_type")),
        encode_feature("swing", floor(col("swing") * 2)),
        encode_feature("offset swing", floor(col("swing") * 2 + 0.5)),
        encode_feature("fine swing", floor(col("swing") * 6)),
        encode_feature("falls", floor(col("falls") * 10)),
        encode_feature("level", floor(col("level") + 0.5)),
    )
    return array_distinct(array_compact(concat(base_features, name_features)))


def _count_features_by_label(train_df: DataFrame) -> DataFrame:
    """Count training schemes by ``feature`` and ``label``."""
    pairs = train_df.select(
        explode("features").alias("feature"), col("scheme_category").alias("label")
    )
    return materialize(pairs.groupBy("feature", "label").count(), "feature-counts")


def _predict_labels(schemes: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the highest-scoring label for each scheme.

    The baseline score treats every feature as unseen. A ``gain`` is then added for each feature
    that occurred with the label in training.
    """
    vocab_size = counts.select(count_distinct("feature")).scalar()
    label_stats = (
        counts.groupBy("label")
        .agg(log(F.max("count")).alias("prior"), F.sum("count").alias("total"))
        .withColumn("unseen", log(SMOOTHING / (col("total") + SMOOTHING * vocab_size)))
    )
    # Cast to decimal so that the sum does not depend on row order.
    gains = counts.withColumn(
        "gain", log(1 + col("count") / SMOOTHING).cast("decimal(8, 6)")
    )
    gains = materialize(
        join_lookup(gains, materialize(label_stats, "labels"), ["label"]), "gains"
    )
    score = col("prior") + col("feature_count") * col("unseen") + col("gain")
    features = schemes.select(
        "scheme_code",
        size("features").alias("feature_count"),
        explode("features").alias("feature"),
    )
    candidates = (
        join_lookup(features, gains, ["feature"])
        .groupBy("scheme_code", "feature_count", "label", "prior", "unseen")
        .agg(F.sum("gain").alias("gain"))
    )
    return candidates.groupBy("scheme_code").agg(
        F.max(struct(score, "label"))["label"].alias("predicted_category")
    )


def predict_categories(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Fit on the ``train`` split only and return a ``predicted_category`` for every scheme."""
    enriched = with_data_split(metadata).join(
        compute_price_features(prices), "scheme_code", "left"
    )
    features = scheme_features().alias("features")
    schemes = materialize(
        enriched.select("scheme_code", "scheme_category", "data_split", features),
        "features",
    )
    counts = _count_features_by_label(schemes.filter(col("data_split") == "train"))
    predictions = _predict_labels(schemes, counts)
    return schemes.drop("features").join(predictions, "scheme_code", "left")
