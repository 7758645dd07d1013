"""Boundary-condition tests for the audit jobs, using hand-calculated expected results."""

from collections import Counter
from datetime import date, datetime
from math import nan

from navledger.plans import audits
from tests.support import document, make_price_row, collect_rows

day = date.fromisoformat
MONDAY = datetime(2025, 1, 6)
TUESDAY = datetime(2025, 1, 7)


def test_lookback_includes_cutoff_and_has_no_upper_bound(spark, tables):
    nav_dates = ["2020-01-01", "2020-01-02", "2020-01-02", "2025-01-31", None]
    data_dir = tables(
        nav_history=[
            *(make_price_row(1, d, None) for d in nav_dates),
            make_price_row(2, None, 1.0),
        ]
    )
    assert sorted(audits.nav_date_bounds(spark, data_dir).collect()) == [
        (1, day("2020-01-01"), day("2025-01-31"), day("2020-01-02"), 3, 2),
        (2, None, None, None, 0, 0),
    ]


def test_nav_gaps_exceed_fourteen_days_and_ignore_invalid_prices(spark, tables):
    navs = {"2024-01-01": 1.0, "2024-01-15": 1.0, "2024-01-22": 0.0, "2024-01-30": 1.0}
    data_dir = tables(nav_history=[make_price_row(1, *point) for point in navs.items()])
    expected = (1, day("2024-01-15"), day("2024-01-30"), 15, 10)
    assert audits.nav_gaps(spark, data_dir).collect() == [expected]


def test_scheme_is_stale_when_price_is_eight_days_old_or_missing(spark, tables):
    load_dates = ["2024-12-24", "2024-12-25", "2024-12-25"]
    data_dir = tables(
        schemes=[(code, "a") for code in (1, 2, 2, 3, None)],
        nav_history=[
            make_price_row(1, "2024-12-24", 1.0),
            make_price_row(2, "2024-12-20", 1.0, "2024-12-21", live=True),
            *(
                make_price_row(2, "2024-12-23", 1.0, load_date, live=True)
                for load_date in load_dates
            ),
            make_price_row(3, "2025-01-01", 1.0),
        ],
    )
    stale_rows = sorted(audits.stale_schemes(spark, data_dir).collect())
    assert stale_rows == [(2, day("2024-12-23"), 8, 2), (3, None, None, 0)]


def test_scheme_survival_allows_gaps_and_ignores_future_prices(spark, tables):
    price_keys = [
        (1, "2022-12-31"),
        (1, "2024-01-01"),
        (2, "2022-01-01"),
        (2, "2025-01-01"),
    ]
    data_dir = tables(nav_history=[make_price_row(*key, 1.0) for key in price_keys])
    assert sorted(audits.scheme_survival(spark, data_dir).collect()) == [
        (2022, 2022, 2, 2, 1.0),
        (2022, 2023, 2, 1, 0.5),
        (2022, 2024, 2, 1, 0.5),
    ]


def test_missed_backfill_requires_status_flag_and_no_history(spark, tables):
    data_dir = tables(
        schemes=[(code, "a") for code in (1, 1, 2, 3)],
        scheme_metadata=[(4, None, None, None, None)],
        historical_data_status=[(1, False), (1, False), (2, None), (3, True)],
        nav_history=[
            make_price_row(1, "2024-01-02", 1.0, live=True),
            make_price_row(3, None, None),
        ],
    )
    assert sorted(audits.reconcile_tables(spark, data_dir).collect()) == [
        (1, True, False, True, 0, 1, True),
        (2, True, False, False, 0, 0, False),
        (3, True, False, True, 1, 0, False),
        (4, False, True, False, 0, 0, False),
    ]


def test_restatement_requires_distinct_finite_prices(spark, tables):
    loads = [
        (0.0, "2024-12-02"),
        (3.0, "2024-12-02"),
        (9.0, "2024-12-03"),
        (2.0, "2024-12-04"),
    ]
    data_dir = tables(
        nav_history=[make_price_row(1, "2024-01-02", *load) for load in loads]
        + [make_price_row(2, "2024-01-02", nav) for nav in (1.0, 1.0, nan, None)]
    )
    assert audits.nav_restatements(spark, data_dir).collect() == [
        (
            1,
            day("2024-01-02"),
            4,
            day("2024-12-02"),
            day("2024-12-04"),
            3.0,
            2.0,
            0.0,
            9.0,
        )
    ]


def test_nav_jumps_exceed_factor_of_two_and_flag_reversals(spark, tables):
    navs = [1.0, 2.0, 20.0, 2.5]
    data_dir = tables(
        nav_history=[
            make_price_row(1, f"2024-01-0{n}", nav) for n, nav in enumerate(navs, 1)
        ]
    )
    assert sorted(audits.nav_jumps(spark, data_dir).collect()) == [
        (1, day("2024-01-03"), 2.0, 20.0, 2.5, True),
        (1, day("2024-01-04"), 20.0, 2.5, None, False),
    ]


def test_reload_diff_compares_with_stored_history_by_date(spark, tables):
    stored_points = [(1, 1.0), (2, 1.0), (2, 2.0), (3, nan), (4, 4.0)]
    points = [
        ("2-1-2024", 2),
        ("3-1-2024", "N.A."),
        ("4-1-2024", 5),
        ("5-1-2024", 5),
        (None, 1),
    ]
    data_dir = tables(
        nav_history=[
            make_price_row(1, f"2024-01-0{n}", nav) for n, nav in stored_points
        ]
        + [
            make_price_row(1, "2024-01-05", 5.0, live=True),
            make_price_row(2, "2024-01-01", 1.0),
        ],
        landed_files=[
            (7, "1.json", MONDAY, document(1, *points)),
            (8, "1.json", TUESDAY, "{}"),
        ],
    )
    assert audits.history_reload_diff(spark, data_dir).collect() == [(1, 7, 1, 1, 1, 2)]


def test_metadata_drift_uses_only_non_null_values_from_latest_live_file(spark, tables):
    def make_live_file(file_id: int, landed_at: datetime, **meta) -> tuple:
        return (
            file_id,
            "1_2025-01-06.live.json",
            landed_at,
            document(1, ("3-1-2025", 1), **meta),
        )

    data_dir = tables(
        scheme_metadata=[(1, "A", None, "Debt", "Alder")],
        landed_files=[
            make_live_file(2, MONDAY, scheme_name="Birch"),
            make_live_file(
                1, TUESDAY, fund_house="A ", scheme_type="Open", scheme_category="Debt"
            ),
        ],
    )
    drift = sorted(audits.metadata_drift(spark, data_dir).collect())
    assert drift == [(1, "fund_house", "A", "A "), (1, "scheme_type", None, "Open")]


def test_payload_keys_are_counted_once_per_document_and_section(spark, tables):
    data_dir = tables(
        landed_files=[
            (
                1,
                "1.json",
                MONDAY,
                '{"meta": {"x": {"deep": 1}}, "data": [{"x": null}, {"x": 1}]}',
            ),
            (2, "any.json", TUESDAY, '{"meta": 5}'),
            (3, "notes.txt", TUESDAY, '{"note": 1}'),
        ]
    )
    monday, tuesday = MONDAY.date(), TUESDAY.date()
    assert sorted(audits.payload_key_census(spark, data_dir).collect()) == [
        ("data", "x", 1, monday, monday),
        ("meta", "x", 1, monday, monday),
        ("top", "data", 1, monday, monday),
        ("top", "meta", 2, monday, tuesday),
    ]


def test_failure_streak_ends_on_success_or_day_without_requests(spark, tables):
    attempts = [(1, 500, ""), (2, 200, "{"), (2, None, None), (4, 404, "")]
    attempts += [(5, 500, ""), (5, 200, "{}"), (6, 429, ""), (7, 404, "")]
    responses = [
        (n, datetime(2025, 1, day_of_month), "/mf/1", status, 5, body)
        for n, (day_of_month, status, body) in enumerate(attempts)
    ]
    assert collect_rows(
        audits.failing_fetch_streaks(spark, tables(nav_responses=responses))
    ) == Counter(
        [
            ("/mf/1", day("2025-01-01"), day("2025-01-02"), 3, None),
            ("/mf/1", day("2025-01-06"), day("2025-01-07"), 2, 404),
        ]
    )
