"""Skew-aware lookup joins: broadcast a small lookup table, otherwise salt the hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from navledger.session import materialize, get_max_group_rows, estimate_size_bytes

MAX_BROADCAST_SETTING = "spark.navledger.maxBroadcastBytes"

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table's files fit the broadcast threshold (default 8 MiB)."""
    max_bytes = int(df.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(8 << 20)))
    return estimate_size_bytes(df) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits the broadcast threshold."""
    return broadcast(df) if is_broadcastable(df) else df


def prepare_summary_for_join(
    summary: DataFrame, source: DataFrame, label: str
) -> DataFrame:
    """Prepare an aggregate of the materialized table ``source`` for a join.

    The aggregate is no larger than its source, so it is broadcast directly if the source is small.
    Otherwise it is materialized first so that its own size can be checked.
    """
    if is_broadcastable(source):
        return broadcast(summary)
    return broadcast_if_small(materialize(summary, label))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a materialized lookup table with few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The join keys must have the same types on
    both sides. A small lookup table is broadcast. Otherwise the keys of ``df`` are counted and the
    hot keys are salted, with their lookup rows replicated to every salt bucket. The salt is a hash
    of the row's content, so it is deterministic across task retries.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)

    key_hash = xxhash64(*join_keys)
    hot_keys = (
        df.groupBy(key_hash.alias("hot_key"))
        .agg(ceil(count("*") / get_max_group_rows(df.sparkSession)).alias("hot_lanes"))
        .filter(col("hot_lanes") > 1)
        .orderBy(desc("hot_lanes"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = broadcast(materialize(hot_keys, "hot-keys"))
    num_salts = coalesce("hot_lanes", lit(1))
    salted_df = df.join(hot_keys, key_hash == col("hot_key"), "left").select(
        *df.columns, pmod(xxhash64(*df.columns), num_salts).alias("join_lane")
    )
    replicated_df = lookup_df.join(hot_keys, key_hash == col("hot_key"), "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("join_lane")
    )
    return salted_df.join(replicated_df, [*join_keys, "join_lane"], how).drop(
        "join_lane"
    )
