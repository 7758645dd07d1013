"""Refresh the scheme list snapshot and track its change history."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from navledger.operators import scheme_lists
from navledger.sources.batch_table import BatchTable
from navledger.sources.store import Store
from navledger.sources.tables import open_store, read_table

log = logging.getLogger(__name__)

NAME_PERIODS_SCHEMA = (
    "scheme_code BIGINT, valid_from DATE, valid_to DATE, scheme_name STRING"
)

# A small sample for a quick trial crawl: the first ten schemes and one from later in the list.
SAMPLE_POSITIONS = (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 245)


def _filter_new_pages(table: BatchTable, pages: DataFrame) -> DataFrame:
    """Return pages fetched after the last applied list, whose date is its batch's name."""
    applied_dates = [batch for batch in table.finished() if not batch.isdecimal()]
    return (
        pages.filter(col("fetch_date") > date.fromisoformat(applied_dates[-1]))
        if applied_dates
        else pages
    )


def apply_latest_list(store: Store, pages: DataFrame) -> None:
    """Replace the stored snapshot with the latest valid list in ``pages``, if it is newer."""
    latest_date = max(
        scheme_lists.get_valid_list_dates(_filter_new_pages(store.scheme_list, pages)),
        default=None,
    )
    if latest_date is None:
        log.warning("no newer scheme list arrived whole; the stored one stays")
        return
    snapshot = scheme_lists.parse_snapshot_rows(
        scheme_lists.filter_pages_by_date(pages, [latest_date])
    )
    store.scheme_list.replace(snapshot, str(latest_date))
    store.refresh_views()


def refresh_scheme_list(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replace the stored CSV snapshot of the scheme list with the latest complete list.

    A failed or partial fetch, or a failed write, leaves the old snapshot in place.
    """
    store = open_store(spark, data_dir, store_dir, "schemes")
    apply_latest_list(store, read_table(spark, data_dir, "list_responses"))
    return store.scheme_list.read()


def schemes_by_position(
    spark: SparkSession, data_dir: str, positions: tuple[int, ...] = SAMPLE_POSITIONS
) -> DataFrame:
    """Select schemes by position in the latest valid list, as a sample for a trial crawl."""
    pages = read_table(spark, data_dir, "list_responses")
    latest_dates = scheme_lists.get_valid_list_dates(pages)[-1:]
    return scheme_lists.get_entries_at_positions(
        scheme_lists.filter_pages_by_date(pages, latest_dates), positions
    )


def scheme_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the schemes added, removed and renamed between consecutive valid lists."""
    pages = read_table(spark, data_dir, "list_responses")
    dates = scheme_lists.get_valid_list_dates(pages)
    listings = scheme_lists.extract_listings(
        scheme_lists.filter_pages_by_date(pages, dates)
    )
    periods = scheme_lists.build_name_periods(listings, dates)
    return scheme_lists.derive_change_events(periods, min(dates, default=None))


def scheme_name_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of scheme names, which the snapshot does not retain.

    Updates are incremental: only lists newer than the last one applied extend the stored periods.
    """
    table = Store(spark, store_dir).table("scheme_name_periods", NAME_PERIODS_SCHEMA)
    pages = _filter_new_pages(table, read_table(spark, data_dir, "list_responses"))
    dates = scheme_lists.get_valid_list_dates(pages)
    if dates:
        listings = scheme_lists.extract_listings(
            scheme_lists.filter_pages_by_date(pages, dates)
        )
        table.replace(
            scheme_lists.extend_periods(table.read(), listings, dates), str(dates[-1])
        )
    return table.read()
