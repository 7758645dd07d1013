"""Forward as-of join of queued tasks to their replies.

A range join would pair every task of a high-traffic path with all of its replies. Instead, both
are unioned into a timeline of distinct timestamps per path, which is searched at two levels: within
each minute, then across per-minute aggregates. This splits a skewed path into many small window
partitions, and the time range bounds its number of aggregate rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    hour,
    lit,
    minute,
    struct,
    unix_date,
)

from navledger.operators.frames import union_tables


def match_first_replies(
    tasks: DataFrame, replies: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Match each task to its path's first reply between ``sent_at`` and ``sent_at + tolerance``.

    ``tasks`` has ``url_path`` and ``sent_at``. ``replies`` has ``url_path`` and the two columns
    that are added, ``requested_at`` and ``response_id``. Both are null for unmatched tasks.
    """
    minute_window = Window.partitionBy("url_path", "minute").orderBy(desc("at"))
    later_minutes = (
        Window.partitionBy("url_path")
        .orderBy(desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = _build_timeline(tasks, replies)
    minute_summaries = (
        timeline.groupBy("url_path", "minute")
        .agg(F.min("reply").alias("reply"))
        .select(
            "url_path",
            "minute",
            F.min("reply").over(later_minutes).alias("later_reply"),
        )
    )
    matches = (
        timeline.withColumn("reply", F.min("reply").over(minute_window))
        .filter("has_task")
        .join(minute_summaries, ["url_path", "minute"])
        .withColumn("reply", coalesce("reply", "later_reply"))
        .select("url_path", col("at").alias("sent_at"), "reply.*")
        .filter(col("requested_at") <= col("sent_at") + lit(tolerance))
    )
    return tasks.join(matches, ["url_path", "sent_at"], "left")


def _build_timeline(tasks: DataFrame, replies: DataFrame) -> DataFrame:
    """Return one row per path and timestamp ``at``, with ``has_task`` and the first ``reply``."""
    reply = struct("requested_at", "response_id").alias("reply")
    events = union_tables(
        tasks.select("url_path", col("sent_at").alias("at")),
        replies.select("url_path", col("requested_at").alias("at"), reply),
    )
    epoch_hours = unix_date(col("at").cast("date")).cast("bigint") * 24 + hour("at")
    return (
        events.groupBy("url_path", "at")
        .agg(
            bool_or(col("reply").isNull()).alias("has_task"),
            F.min("reply").alias("reply"),
        )
        .withColumn("minute", epoch_hours * 60 + minute("at"))
    )
