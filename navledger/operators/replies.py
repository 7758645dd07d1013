"""Extract documents, quotes and failures from logged price service responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    explode,
    hour,
    lit,
    posexplode,
    size,
    struct,
    unix_date,
    when,
)

from navledger.functions.evaluation import evaluate_once
from navledger.functions.json_documents import (
    is_json,
    parse_price_document,
    typed_point,
)
from navledger.functions.names import is_latest_price_path, extract_scheme_code
from navledger.functions.values import parse_code
from navledger.operators.ranks import top_n_per_group
from navledger.schemas import METADATA_FIELDS


def failure_reason() -> Column:
    """Return the reason a request failed, or null for an HTTP 200 response with valid JSON."""
    status = col("http_status")
    return (
        when(status.isNull(), "timeout")
        .when(status != 200, concat(lit("http_"), status.cast("string")))
        .when(~is_json(col("body")), "bad_json")
    )


def to_landed_files(responses: DataFrame) -> DataFrame:
    """Convert successful service responses to file records for the landing area."""
    return responses.filter("failure IS NULL").selectExpr(
        "response_id AS file_id", "file_name", "requested_at AS landed_at", "body"
    )


def _with_documents(responses: DataFrame) -> DataFrame:
    document = when(col("http_status") == 200, parse_price_document(col("body")))
    return (
        responses.withColumn("scheme_code", extract_scheme_code(col("url_path")))
        .filter(col("scheme_code").isNotNull())
        .withColumn("document", evaluate_once(document))
    )


def history_replies(responses: DataFrame) -> DataFrame:
    """Return full-history responses with the requested ``scheme_code`` and parsed ``document``.

    ``reason`` is set for requests that returned no prices.
    """
    data = col("document.data")
    reason = when(data.isNull(), coalesce(failure_reason(), lit("no_data"))).when(
        size(data) == 0, "empty_data"
    )
    history_responses = _with_documents(
        responses.filter(~is_latest_price_path(col("url_path")))
    )
    return history_responses.withColumn("reason", reason).drop("body")


def failed_histories(history_responses: DataFrame) -> DataFrame:
    """Return the :func:`history_replies` rows that contain no prices."""
    failed = history_responses.filter(col("reason").isNotNull())
    return failed.select("response_id", "scheme_code", "http_status", "reason")


def get_latest_histories(history_responses: DataFrame) -> DataFrame:
    """Return each scheme's latest :func:`history_replies` document that has a ``data`` array."""
    valid_responses = history_responses.filter(col("document.data").isNotNull())
    latest_first = [desc("requested_at"), desc("response_id")]
    latest = top_n_per_group(valid_responses, ["scheme_code"], latest_first, 1)
    return latest.select("scheme_code", "document")


def flatten_histories(histories: DataFrame) -> DataFrame:
    """Explode :func:`get_latest_histories` to one row per price point, with response metadata.

    The metadata is in the same document, so no join is needed.
    """
    points = histories.select(
        "scheme_code",
        *[f"document.meta.{name}" for name in METADATA_FIELDS],
        posexplode("document.data").alias("point_index", "point"),
    )
    typed_points = points.withColumn("point", evaluate_once(typed_point(col("point"))))
    return typed_points.select(
        "point.*", "scheme_code", *METADATA_FIELDS, "point_index"
    )


def extract_quotes(responses: DataFrame) -> DataFrame:
    """Extract dated, positive prices from responses whose scheme code matches the request."""
    return (
        _with_documents(responses.filter(col("http_status") == 200))
        .filter(parse_code(col("document.meta.scheme_code")) == col("scheme_code"))
        .withColumn("point", explode("document.data"))
        .withColumn("point", evaluate_once(typed_point(col("point"))))
        .select("scheme_code", "requested_at", "response_id", "point.*")
        .filter(col("nav_date").isNotNull() & (col("nav") > 0))
    )


def latest_quotes(quoted: DataFrame) -> DataFrame:
    """Deduplicate :func:`extract_quotes` to one row per scheme and day.

    Keeps the quote from the latest response, breaking ties by highest price.
    """
    return (
        quoted.groupBy("scheme_code", "nav_date")
        .agg(F.max(struct("requested_at", "response_id", "nav")).alias("winner"))
        .select("scheme_code", "nav_date", "winner.*")
    )


def find_failure_streaks(responses: DataFrame, min_days: int) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days where every request to a path failed."""
    failing_days = (
        responses.select(
            "url_path",
            col("requested_at").cast("date").alias("day"),
            failure_reason().isNotNull().alias("failed"),
            struct("requested_at", "response_id", "http_status").alias("attempt"),
        )
        .groupBy("url_path", "day")
        .agg(
            bool_and("failed").alias("failed"),
            count("*").alias("attempts"),
            F.max("attempt").alias("last_attempt"),
        )
        .filter("failed")
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("url_path").orderBy("day"))
    return (
        failing_days.withColumn("streak", unix_date("day") - row_number)
        .groupBy("url_path", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("attempts").alias("attempts"),
            F.max("last_attempt")["http_status"].alias("last_status"),
        )
        .filter(datediff("last_day", "first_day") + 1 >= min_days)
        .drop("streak")
    )


def aggregate_hourly_health(responses: DataFrame) -> DataFrame:
    """Aggregate request counts, outcomes and latency per hour and endpoint (batch or streaming)."""
    status = col("http_status")
    return responses.groupBy(
        col("requested_at").cast("date").alias("request_date"),
        hour("requested_at").alias("request_hour"),
        when(is_latest_price_path(col("url_path")), "latest")
        .otherwise("history")
        .alias("endpoint"),
    ).agg(
        count("*").alias("attempts"),
        count_if(status == 200).alias("ok"),
        count_if(status.isNull()).alias("timeouts"),
        count_if(status == 429).alias("throttled"),
        count_if(~status.isin(200, 429)).alias("errors"),
        avg("elapsed_ms").alias("mean_ms"),
        F.max("elapsed_ms").alias("max_ms"),
    )
