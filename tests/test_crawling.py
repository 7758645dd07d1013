import json
from collections import Counter
from datetime import date, datetime
from unittest import mock

import pytest

from navledger.plans import crawling, daily, lists, loading
from navledger.plans.lists_sql import SCHEME_NAME_HISTORY
from navledger.sources.service import RecordedService
from navledger.sources.store import STORED_TABLES, Store
from navledger.sources.tables import open_store
from navledger.streaming.crawling import stream_crawl_tasks, stream_plan_on_new_list
from tests.awkward_tables import generate_edge_case_tables
from tests.sql_comparison import assert_matches_sql
from tests.support import (
    read_csv_lines,
    document,
    get_file_mtimes,
    make_price_row,
    collect_rows,
    stopping_at,
)

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def noon(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, 12)


def page(*codes: int) -> str:
    return json.dumps(
        [{"schemeCode": code, "schemeName": f"Fund {code}"} for code in codes]
    )


def make_task_message(code: int, crawl_historical: bool) -> str:
    return json.dumps({"scheme_code": str(code), "crawl_historical": crawl_historical})


# Synthetic responses: scheme 1 succeeds on day one, 2 only on day two, and 3 has the wrong code.
HISTORY_DOCUMENT = document(1, ("2-1-2025", 9), ("3-1-2025", 10), fund_house="A")
RESPONSES = [
    (1, noon(MONDAY), "/mf/1", 200, 5, '{"meta": {'),
    (2, noon(MONDAY), "/mf/1", 200, 5, HISTORY_DOCUMENT),
    (3, noon(MONDAY), "/mf/2", None, 5, None),
    (4, noon(MONDAY), "/mf/3/latest", 200, 5, document(4, ("3-1-2025", 30))),
    (5, noon(TUESDAY), "/mf/1", 200, 5, document(1, ("6-1-2025", 99))),
    (
        6,
        noon(TUESDAY),
        "/mf/1/latest",
        200,
        5,
        document(1, ("6-1-2025", 11), fund_house="B"),
    ),
    (7, noon(TUESDAY), "/mf/2", 200, 5, document(2, ("6-1-2025", 20))),
]
CRAWL_TABLES = {
    "schemes": [(1, "a"), (2, "b"), (3, "c")],
    "historical_data_status": [(2, None), (3, False)],
    "nav_responses": RESPONSES,
}
MESSAGES = [
    (1, noon(MONDAY), make_task_message(1, True)),
    (1, noon(MONDAY), make_task_message(1, True)),
    (2, noon(TUESDAY), make_task_message(1, True)),
    (3, noon(MONDAY), make_task_message(2, True)),
    (4, noon(MONDAY), make_task_message(2, False)),
    (5, noon(MONDAY), "retry 2"),
]


def test_invalid_list_or_failed_write_preserves_snapshot(spark, tables, store_dir):
    invalid_list = [(1, MONDAY, 200, page(2)), (2, MONDAY, 500, page(3))]
    data_dir = tables(schemes=[(1, "Old")], list_responses=invalid_list)
    assert collect_rows(lists.refresh_scheme_list(spark, data_dir, store_dir)) == {
        (1, "Old"): 1
    }

    tables(list_responses=[(3, TUESDAY, 200, page(4))])
    with stopping_at("schemes"):
        lists.refresh_scheme_list(spark, data_dir, store_dir)
    assert collect_rows(Store(spark, store_dir).read("schemes")) == {(1, "Old"): 1}

    snapshot_df = lists.refresh_scheme_list(spark, data_dir, store_dir)
    assert read_csv_lines(snapshot_df) == ["scheme_code,scheme_name", "4,Fund 4"]


def test_incremental_name_history_matches_full_recompute(spark, tables, store_dir):
    pages = generate_edge_case_tables()["list_responses"]
    for days in ([3], [4], [5, 6, 7], [8], [9, 10, 11]):
        data_dir = tables(list_responses=[row for row in pages if row[1].day in days])
        periods_df = lists.scheme_name_history(spark, data_dir, store_dir)
    assert_matches_sql(periods_df.toArrow(), SCHEME_NAME_HISTORY, data_dir)

    mtimes_before = get_file_mtimes(store_dir)
    lists.scheme_name_history(spark, data_dir, store_dir)
    assert get_file_mtimes(store_dir) == mtimes_before


def test_replanning_overwrites_only_tasks_for_that_run_date(spark, tables, store_dir):
    data_dir = tables(schemes=[(1, "a")])
    crawling.plan_crawl(spark, data_dir, store_dir, MONDAY)
    crawling.plan_crawl(spark, data_dir, store_dir, TUESDAY)
    crawling.plan_crawl(
        spark, tables(historical_data_status=[(1, False)]), store_dir, TUESDAY
    )
    tasks_df = (
        Store(spark, store_dir).tasks.read().select("run_date", "crawl_historical")
    )
    assert collect_rows(tasks_df) == {(MONDAY, True): 1, (TUESDAY, False): 1}


@pytest.mark.parametrize("stop", ["replies", "rejects", "handled_messages"])
def test_responses_and_failures_are_written_exactly_once_after_crash(
    spark, tables, store_dir, stop
):
    data_dir = tables(crawl_messages=MESSAGES, nav_responses=RESPONSES)
    with stopping_at(stop):
        crawling.crawl_and_land(spark, data_dir, store_dir)
    outcomes_df = crawling.crawl_and_land(spark, data_dir, store_dir)

    store = Store(spark, store_dir)
    assert collect_rows(outcomes_df, "outcome") == {
        ("landed",): 2,
        ("failed",): 2,
        ("bad_task",): 1,
    }
    assert collect_rows(store.landing(), "file_name", "body") == {
        ("1.json", RESPONSES[4][5]): 1
    }
    assert collect_rows(store.rejects.read(), "message", "reason") == Counter(
        [
            (make_task_message(2, True), "timeout"),
            (make_task_message(2, False), "no_reply"),
            ("retry 2", "bad_task"),
        ]
    )


def test_processed_messages_are_not_refetched(spark, tables, store_dir):
    data_dir = tables(crawl_messages=MESSAGES, nav_responses=RESPONSES)
    first_run_rows = collect_rows(crawling.crawl_and_land(spark, data_dir, store_dir))
    with mock.patch.object(RecordedService, "fetch") as mock_fetch:
        rerun_df = crawling.crawl_and_land(
            spark, tables(crawl_messages=MESSAGES[:3]), store_dir
        )
    mock_fetch.assert_not_called()
    assert collect_rows(rerun_df) == first_run_rows


def test_landed_responses_can_be_ingested(spark, tables, store_dir):
    data_dir = tables(crawl_messages=MESSAGES, nav_responses=RESPONSES)
    crawling.crawl_and_land(spark, data_dir, store_dir)
    assert collect_rows(loading.ingest_replies(spark, store_dir)) == {
        (1, MONDAY, 99, False, None): 1
    }


def test_planned_tasks_are_fetched_and_loaded_from_stored_queue(
    spark, tables, store_dir
):
    data_dir = tables(**CRAWL_TABLES)
    store = Store(spark, store_dir)
    for run_date in (date(2025, 1, 5), MONDAY, MONDAY):
        crawling.plan_crawl(spark, data_dir, store_dir, run_date)
    decoded_df = crawling.decode_crawl_tasks(spark, store_dir)
    assert collect_rows(decoded_df, "url_path") == {
        ("/mf/1",): 2,
        ("/mf/2",): 2,
        ("/mf/3/latest",): 2,
    }

    expected = Counter(
        [
            ("/mf/1", 1, 2, date(2025, 1, 5), "1.json", "landed", 2),
            ("/mf/2", 2, 2, date(2025, 1, 5), "2.json", "failed", None),
            (
                "/mf/3/latest",
                3,
                2,
                date(2025, 1, 5),
                "3_2025-01-06.live.json",
                "landed",
                4,
            ),
        ]
    )
    assert (
        collect_rows(crawling.crawl_queue(spark, store_dir, recordings_dir=data_dir))
        == expected
    )
    assert collect_rows(store.prices.read(), "scheme_code", "nav") == {
        (1, 9): 1,
        (1, 10): 1,
    }
    assert collect_rows(store.status()) == {(1, True): 1}
    assert collect_rows(store.rejects.read(), "reason") == {("timeout",): 2}

    mtimes_before = get_file_mtimes(store_dir)
    assert (
        collect_rows(crawling.crawl_queue(spark, store_dir, recordings_dir=data_dir))
        == expected
    )
    assert get_file_mtimes(store_dir) == mtimes_before


def test_crawl_stream_consumes_tasks_from_planning_stream(spark, tables, store_dir):
    data_dir = tables(**CRAWL_TABLES)
    for response_id, (day, code) in enumerate([(MONDAY, 1), (TUESDAY, 2)]):
        tables(list_responses=[(response_id, day, 200, page(code))])
        stream_plan_on_new_list(spark, data_dir, store_dir)
        landed_df = stream_crawl_tasks(
            spark, store_dir, store_dir, recordings_dir=data_dir
        )
    assert collect_rows(landed_df) == {
        ("1.json", 1, MONDAY, 2, 1): 1,
        ("2.json", 2, TUESDAY, 7, 1): 1,
    }


def test_queued_repair_fills_history_gap(spark, tables, store_dir):
    full_history = [("2-1-2024", 1), ("12-1-2024", 2), ("22-1-2024", 3)]
    data_dir = tables(
        schemes=[(1, "a")],
        historical_data_status=[(1, True)],
        nav_history=[
            make_price_row(1, "2024-01-02", 1.0),
            make_price_row(1, "2024-01-22", 3.0),
        ],
        nav_responses=[(1, noon(MONDAY), "/mf/1", 200, 5, document(1, *full_history))],
    )
    store = open_store(spark, data_dir, store_dir, *STORED_TABLES)
    planned_df = crawling.plan_repair_crawl(spark, store_dir, store_dir)
    assert collect_rows(planned_df, "reason") == {("holes",): 1}
    crawling.crawl_queue(spark, store_dir, recordings_dir=data_dir)
    assert collect_rows(store.prices.read(), "nav") == {(1,): 1, (2,): 1, (3,): 1}
    assert crawling.plan_repair_crawl(spark, store_dir, store_dir).isEmpty()


def test_repair_replaces_history_only_with_valid_response(spark, tables, store_dir):
    data_dir = tables(
        schemes=[(code, "a") for code in range(1, 6)],
        historical_data_status=[(code, True) for code in range(1, 5)] + [(5, None)],
        nav_history=[
            make_price_row(1, "2024-01-02", 1.0, live=True),
            *(
                make_price_row(2, day, 1.0)
                for day in ("2024-01-01", "2024-01-16", None)
            ),
            *(make_price_row(3, "2024-01-02", nav) for nav in (1.0, 0.0)),
            *(make_price_row(4, day, 1.0) for day in ("2024-01-01", "2024-01-15")),
        ],
        nav_responses=[
            (9, noon(MONDAY), "/mf/1", 200, 5, document(1, ("1-1-2020", 1))),
            (
                2,
                noon(TUESDAY),
                "/mf/1",
                200,
                5,
                document(1, ("2-1-2024", 1), ("3-1-2024", 1)),
            ),
            (3, noon(TUESDAY), "/mf/1", 500, 5, ""),
            (4, noon(MONDAY), "/mf/2", 200, 5, document(2)),
        ],
    )
    assert sorted(
        crawling.repair_nav_history(spark, data_dir, store_dir).collect()
    ) == [
        (1, "missing", "loaded", 1, 2, 1),
        (2, "gap", "rejected", 2, 2, 0),
        (3, "bad_row", "failed", 1, 1, 0),
    ]
    store = Store(spark, store_dir)
    assert collect_rows(store.rejects.read(), "scheme_code", "reason") == {
        (3, "no_reply"): 1
    }
    assert collect_rows(store.quarantine.read(), "file_name", "reason") == {
        ("2.json", "no_data"): 1
    }


def test_daily_refresh_updates_all_tables_and_is_idempotent(spark, tables, store_dir):
    data_dir = tables(
        **CRAWL_TABLES,
        list_responses=[(1, MONDAY, 200, page(1, 3, 8))],
        nav_history=[
            make_price_row(1, "2020-01-01", 1.0),
            make_price_row(1, "2025-01-04", 2.0, live=True),
        ],
    )
    expected = Counter(
        [
            (1, True, "loaded", 3, date(2025, 1, 4)),
            (3, False, "rejected", 0, None),
            (8, True, "failed", 0, None),
        ]
    )
    assert (
        collect_rows(daily.daily_refresh(spark, data_dir, store_dir, MONDAY))
        == expected
    )

    store = Store(spark, store_dir)
    assert collect_rows(store.metadata(), "scheme_code", "fund_house") == {(1, "A"): 1}
    assert collect_rows(store.status()) == Counter([(1, True), (2, None), (3, False)])
    assert collect_rows(store.rejects.read(), "scheme_code", "reason") == {
        (8, "no_reply"): 1
    }
    assert collect_rows(store.quarantine.read(), "reason") == {("bad_code",): 1}

    mtimes_before = get_file_mtimes(store_dir)
    assert (
        collect_rows(daily.daily_refresh(spark, data_dir, store_dir, MONDAY))
        == expected
    )
    assert get_file_mtimes(store_dir) == mtimes_before


def test_daily_refresh_completes_interrupted_previous_run_first(
    spark, tables, store_dir
):
    data_dir = tables(**CRAWL_TABLES)
    with stopping_at("nav_history", after_writes=1):
        daily.daily_refresh(spark, data_dir, store_dir, MONDAY)
    result_df = daily.daily_refresh(spark, data_dir, store_dir, TUESDAY)
    assert collect_rows(result_df.filter("scheme_code = 1")) == {
        (1, False, "loaded", 3, MONDAY): 1
    }


@pytest.mark.parametrize(
    "stop", [("archive", 0), ("replies", 1)], ids=["after status", "next day"]
)
def test_backfill_resumes_after_crash(spark, tables, store_dir, stop):
    data_dir = tables(**CRAWL_TABLES)
    with stopping_at(*stop):
        daily.backfill_then_incremental(spark, data_dir, store_dir)

    assert collect_rows(
        daily.backfill_then_incremental(spark, data_dir, store_dir)
    ) == Counter(
        [
            (1, MONDAY, True, "loaded", 2),
            (2, MONDAY, True, "failed", 0),
            (3, MONDAY, False, "rejected", 0),
            (1, TUESDAY, False, "loaded", 1),
            (2, TUESDAY, True, "loaded", 1),
            (3, TUESDAY, False, "failed", 0),
        ]
    )
    store = Store(spark, store_dir)
    assert collect_rows(store.prices.read(), "nav") == Counter(
        [(9,), (10,), (11,), (20,)]
    )
    assert collect_rows(store.status()) == {
        (1, True): 2,
        (2, True): 1,
        (2, None): 1,
        (3, False): 1,
    }
