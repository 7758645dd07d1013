"""Exact row positions, medians and top-N rows for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from navledger.session import materialize, get_max_group_rows


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    For limits up to 1,000, Spark applies the limit within each partition before the shuffle, so
    group size does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_positions(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    largest_group: int,
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the ``group_size``.

    ``largest_group`` is an upper bound on group size, measured by the caller. If it is small
    enough, a window sorts each group in one task. Otherwise groups are range-partitioned and
    numbered in parallel, and each range is offset by the row count of the preceding ranges.
    """
    if largest_group > get_max_group_rows(df.sparkSession):
        return _with_range_partitioned_positions(df, group_keys, order_by)
    ordered_window = Window.partitionBy(*group_keys).orderBy(*order_by)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": F.row_number().over(ordered_window).cast("bigint") - 1,
            "group_size": count("*").over(group_window),
        }
    )


def _with_range_partitioned_positions(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Pin the partition count, or Spark coalesces by compressed size, which is tiny for duplicates.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salt with the source partition ID, which is stable across task retries, to spread identical
    # rows over several ranges. Range bounds are sampled, so materialize the row IDs before the
    # two downstream branches read them.
    numbered = materialize(
        df.withColumn("origin", spark_partition_id())
        .repartitionByRange(num_partitions, *group_keys, *order_by, "origin")
        .sortWithinPartitions(*group_keys, *order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("range_id"),
            monotonically_increasing_id().alias("row_id"),
        ),
        "positions",
    ).withColumn("piece", struct("range_id", *group_keys))

    group_window = Window.partitionBy(*[f"piece.{key}" for key in group_keys])
    preceding_rows = F.sum("size").over(group_window.orderBy("piece.range_id")) - col(
        "size"
    )
    range_offsets = (
        numbered.groupBy("piece")
        .agg(F.min("row_id").alias("first_id"), count("*").alias("size"))
        .select(
            "piece",
            (preceding_rows - col("first_id")).alias("shift"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    return numbered.join(materialize(range_offsets, "range-sizes"), "piece").select(
        *df.columns, (col("row_id") + col("shift")).alias("position"), "group_size"
    )


def is_median_row() -> Column:
    """Flag the one or two middle rows of each group. Requires :func:`with_positions` columns."""
    return F.abs(2 * col("position") + 1 - col("group_size")) <= 1


def compute_exact_medians(
    df: DataFrame, group_keys: Sequence[str], value_col: str, largest_group: int
) -> DataFrame:
    """Compute each group's exact ``median`` of a non-null column, and its ``group_size``."""
    return (
        with_positions(
            df.select(*group_keys, value_col), group_keys, [value_col], largest_group
        )
        .filter(is_median_row())
        .groupBy(*group_keys)
        .agg(avg(value_col).alias("median"), F.max("group_size").alias("group_size"))
    )
