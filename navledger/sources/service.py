"""Price service clients for the crawler, backed by HTTP or by recorded responses."""

from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit, when, xxhash64

from navledger.functions.names import LIST_PATH
from navledger.operators.joins import join_lookup
from navledger.operators.ranks import top_n_per_group
from navledger.operators.replies import failure_reason
from navledger.operators.time_spans import TimeSpan, today
from navledger.session import materialize
from navledger.sources.http_client import ATTEMPT_COLUMNS, HttpSettings, answer_requests
from navledger.sources.tables import read_table

REQUEST_KEY = ["url_path", "fetch_date"]


class PriceService(Protocol):
    """Interface for fetching scheme lists and price documents."""

    def fetch_date(self) -> date | None:
        """Return the current fetch date, or None if each request is replayed on its own date."""

    def fetch_list(self, spark: SparkSession, day: date) -> DataFrame:
        """Fetch the scheme list pages for ``day`` with the ``list_responses`` schema."""

    def fetch(self, requests_df: DataFrame, days: TimeSpan) -> DataFrame:
        """Fetch responses for requests unique by ``url_path`` and ``fetch_date`` within ``days``.

        Returns one row per request, with ``response_id``, ``requested_at``, ``failure`` (null on
        success) and ``body`` (null on failure). Evaluating the result may send the requests, so
        it must be materialized before any downstream use.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays the ``list_responses`` and ``nav_responses`` tables of a data directory.

    Each request is matched to the successful attempt with the lowest ID for its path and fetch
    date. The fetch date is ``day`` if given, and otherwise the date its task was sent.
    """

    data_dir: str
    day: date | None = None

    def fetch_date(self) -> date | None:
        return self.day

    def fetch_list(self, spark: SparkSession, day: date) -> DataFrame:
        return read_table(spark, self.data_dir, "list_responses").filter(
            col("fetch_date") == day
        )

    def fetch(self, requests_df: DataFrame, days: TimeSpan) -> DataFrame:
        recorded_df = read_table(
            requests_df.sparkSession, self.data_dir, "nav_responses"
        )
        matched_df = join_lookup(
            self._recorded(recorded_df, days), requests_df, REQUEST_KEY, "semi"
        )
        failure = col("failure")
        attempts_df = matched_df.withColumn("failure", failure_reason())
        responses_df = top_n_per_group(
            attempts_df, REQUEST_KEY, [failure.isNotNull(), *self._order()], 1
        )
        # Avoid a broadcast join: response bodies are far larger than their on-disk size suggests.
        return requests_df.join(responses_df.hint("merge"), REQUEST_KEY, "left").select(
            *requests_df.columns,
            "response_id",
            "requested_at",
            when(col("response_id").isNull(), "no_reply")
            .otherwise(failure)
            .alias("failure"),
            when(failure.isNull(), col("body")).alias("body"),
        )

    def _recorded(self, attempts_df: DataFrame, days: TimeSpan) -> DataFrame:
        """Return the attempts eligible for replay, with their ``fetch_date`` join key."""
        in_range_df = attempts_df.filter(days.holds("requested_at"))
        return in_range_df.withColumn("fetch_date", col("requested_at").cast("date"))

    def _order(self) -> list[Column]:
        return [asc("response_id")]


class LatestRecordedService(RecordedService):
    """Replays each path's latest successful attempt on ``day``, regardless of recording date."""

    def _recorded(self, attempts_df: DataFrame, days: TimeSpan) -> DataFrame:
        return attempts_df.withColumn("fetch_date", lit(self.day))

    def _order(self) -> list[Column]:
        return [desc("requested_at"), desc("response_id")]


@dataclass(frozen=True)
class HttpService:
    """Client for the live service. Requests are idempotent GETs, so Spark task retries are safe."""

    settings: HttpSettings

    def fetch_date(self) -> date:
        return today()

    def fetch_list(self, spark: SparkSession, day: date) -> DataFrame:
        request_df = spark.range(1).select(lit(LIST_PATH).alias("url_path"))
        page_df = self._send(request_df).select(
            "response_id", lit(day).alias("fetch_date"), "http_status", "body"
        )
        return materialize(page_df, "fetched-list")

    def fetch(self, requests_df: DataFrame, days: TimeSpan) -> DataFrame:
        attempts_df = self._send(requests_df).withColumn("failure", failure_reason())
        body = when(col("failure").isNull(), col("body")).alias("body")
        return attempts_df.select(
            *requests_df.columns, "response_id", "requested_at", "failure", body
        )

    def _send(self, requests_df: DataFrame) -> DataFrame:
        schema = f"{requests_df.schema.toDDL()}, {ATTEMPT_COLUMNS}"
        return (
            requests_df.repartition(self.settings.connections, "url_path")
            .mapInArrow(partial(answer_requests, self.settings), schema)
            .withColumn("response_id", xxhash64(*requests_df.columns, "requested_at"))
        )


def choose_service(
    fallback: RecordedService, service_url: str | None, **http_options
) -> PriceService:
    """Return an HTTP client for ``service_url``, or ``fallback`` if no URL is given."""
    return (
        HttpService(HttpSettings(service_url, **http_options))
        if service_url
        else fallback
    )
