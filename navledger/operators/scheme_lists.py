"""Validate and parse scheme list snapshots, and track changes between them.

A snapshot consists of all pages for one ``fetch_date``. It is valid if every page has HTTP status
200 and is a non-empty JSON array; a snapshot with a missing page would look like a mass delisting.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    coalesce,
    col,
    get,
    inline,
    json_array_length,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    split,
    struct,
    when,
)

from navledger.functions.json_documents import is_json_array, parse_scheme_list
from navledger.functions.values import non_empty
from navledger.operators.ranks import with_positions
from navledger.session import ensure_parallelism


def is_valid_page() -> Column:
    """Return whether a ``list_responses`` row is a valid page. The result is never null."""
    body = col("body")
    return (
        col("http_status").eqNullSafe(200)
        & is_json_array(body)
        & ~body.rlike(r"\A\s*\[\s*\]")
    )


def get_valid_list_dates(pages: DataFrame) -> list[date]:
    """Return the dates of valid snapshots in ascending order, at most one per calendar day."""
    snapshots = pages.groupBy("fetch_date").agg(
        bool_and(is_valid_page()).alias("is_good")
    )
    return sorted(row.fetch_date for row in snapshots.filter("is_good").collect())


def filter_pages_by_date(pages: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the pages fetched on the given dates."""
    return pages.filter(col("fetch_date").isin(list(dates)))


def entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per entry, including malformed and duplicate entries."""
    exploded = posexplode(parse_scheme_list(col("body"))).alias(
        "place_on_page", "entry"
    )
    return (
        ensure_parallelism(pages)
        .select("fetch_date", "response_id", exploded)
        .select("fetch_date", "response_id", "place_on_page", "entry.*")
    )


def parse_snapshot_rows(pages: DataFrame) -> DataFrame:
    """Parse one snapshot's pages into ``schemes`` table rows. Empty names become null."""
    name = non_empty(col("scheme_name")).alias("scheme_name")
    return entries(pages).select("scheme_code", name)


def get_entries_at_positions(pages: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Return one valid snapshot's entries at the given zero-based positions across its pages."""
    entry_count = pages.agg(F.sum(json_array_length("body"))).first()[0] or 0
    order_by = ["response_id", "place_on_page"]
    numbered = with_positions(entries(pages), ["fetch_date"], order_by, entry_count)
    return numbered.filter(col("position").isin(list(positions))).select(
        col("position").alias("list_position"), "scheme_code", "scheme_name"
    )


def extract_listings(pages: DataFrame) -> DataFrame:
    """Return one row per snapshot and scheme code, keeping the lexicographically greatest name."""
    return (
        entries(pages)
        .filter(col("scheme_code").isNotNull())
        .groupBy("scheme_code", "fetch_date")
        .agg(F.max("scheme_name").alias("scheme_name"))
    )


def build_name_periods(listings: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build SCD Type 2 periods from consecutive snapshots with the same scheme code and name.

    ``listings`` is the output of :func:`extract_listings` for the snapshots on ``dates``. A period
    runs from its first snapshot to ``valid_to`` (exclusive), which is null for open periods.
    """
    periods = listings.select(
        "scheme_code",
        col("fetch_date").alias("valid_from"),
        _next_date(col("fetch_date"), dates).alias("valid_to"),
        "scheme_name",
    )
    return _merge_adjacent_periods(periods)


def extend_periods(
    periods: DataFrame, listings: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Extend stored :func:`build_name_periods` output with listings from later snapshots."""
    closed_periods = periods.withColumn("valid_to", coalesce("valid_to", lit(dates[0])))
    return _merge_adjacent_periods(
        closed_periods.unionByName(build_name_periods(listings, dates))
    )


def derive_change_events(periods: DataFrame, first_date: date | None) -> DataFrame:
    """Convert period boundaries into ``added``, ``renamed`` and ``removed`` events.

    Schemes in the initial snapshot are not reported as additions.
    """
    window = Window.partitionBy("scheme_code").orderBy("valid_from")
    adjacent_to_previous = lag("valid_to").over(window).eqNullSafe(col("valid_from"))
    adjacent_to_next = lead("valid_from").over(window).eqNullSafe(col("valid_to"))

    def build_event(
        event_date: Column, kind: Column, old_name: Column, new_name: Column
    ) -> Column:
        return struct(
            event_date.alias("fetch_date"),
            kind.alias("change_kind"),
            old_name.alias("old_name"),
            new_name.alias("new_name"),
        )

    name = col("scheme_name")
    start = build_event(
        col("valid_from"),
        when(adjacent_to_previous, "renamed").otherwise("added"),
        when(adjacent_to_previous, lag(name).over(window)),
        name,
    )
    end = build_event(
        when(~adjacent_to_next, col("valid_to")), lit("removed"), name, lit(None)
    )
    return (
        periods.withColumn("events", array(start, end))
        .select("scheme_code", inline("events"))
        .filter(col("fetch_date") > lit(first_date))
        .select("fetch_date", "scheme_code", "change_kind", "old_name", "new_name")
    )


def _next_date(fetch_date: Column, dates: Sequence[date]) -> Column:
    date_array = split(lit(",".join(map(str, dates))), ",").try_cast("array<date>")
    return get(date_array, array_position(date_array, fetch_date).cast("int"))


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    window = Window.partitionBy("scheme_code").orderBy("valid_from")
    is_adjacent = lag("valid_to").over(window).eqNullSafe(col("valid_from"))
    same_name = lag("scheme_name").over(window).eqNullSafe(col("scheme_name"))
    return (
        periods.withColumn("since", when(~(is_adjacent & same_name), col("valid_from")))
        .withColumn("since", F.max("since").over(window))
        .groupBy("scheme_code", "since", "scheme_name")
        .agg(max_by("valid_to", "valid_from").alias("valid_to"))
        .select(
            "scheme_code", col("since").alias("valid_from"), "valid_to", "scheme_name"
        )
    )
