"""Test performance, chart and comparison reports on small inputs against hand-computed results."""

from datetime import date, timedelta
from math import inf, sqrt

from pytest import approx

from navledger.plans import charts, comparisons, crawling, lists, performance, rankings
from tests.support import make_price_row, collect_rows

day = date.fromisoformat


def series(code: int, navs: dict[str, float]) -> list[tuple]:
    return [make_price_row(code, *point) for point in navs.items()]


def daily(code: int, navs, first: str = "2024-01-01") -> list[tuple]:
    return [
        make_price_row(code, str(day(first) + timedelta(n)), float(nav))
        for n, nav in enumerate(navs)
    ]


def make_metadata_row(code: int, house="A", category="Debt", name="Fund") -> tuple:
    return code, house, "Open", category, name


def test_crawl_limit_prioritises_missing_histories_then_scheme_code(spark, tables):
    data_dir = tables(
        schemes=[(code, "a") for code in [*range(60), 59, None]],
        historical_data_status=[(code, code > 0) for code in range(58)] + [(58, None)],
    )
    expected = [(58, True), (59, True), *((code, False) for code in range(48))]
    assert crawling.limit_crawl_tasks(spark, data_dir).collect() == expected


def test_list_changes_and_positions_skip_failed_responses(spark, tables):
    pages = [
        (
            1,
            "2025-01-04",
            200,
            '[{"schemeCode": 1, "schemeName": "a"}, {"schemeCode": 2}]',
        ),
        (2, "2025-01-05", 500, "[]"),
        (4, "2025-01-06", 200, '[{"schemeCode": "1", "schemeName": "A"}]'),
        (
            3,
            "2025-01-06",
            200,
            '[{"schemeCode": "x"}, {"schemeCode": 3, "schemeName": "c"}]',
        ),
    ]
    data_dir = tables(
        list_responses=[
            (n, day(fetch_date), *response) for n, fetch_date, *response in pages
        ]
    )
    assert [
        row[1:] for row in sorted(lists.scheme_list_changes(spark, data_dir).collect())
    ] == [
        (1, "renamed", "a", "A"),
        (2, "removed", None, None),
        (3, "added", None, "c"),
    ]
    selected_rows = sorted(lists.schemes_by_position(spark, data_dir).collect())
    assert selected_rows == [(0, None, None), (1, 3, "c"), (2, 1, "A")]


def test_daily_returns_skip_invalid_prices_and_use_latest_load(spark, tables):
    rows = [
        *daily(1, [8, 0, inf, 99]),
        make_price_row(1, "2024-01-04", 10.0, loaded="2024-12-03"),
    ]
    returns_df = performance.daily_returns(spark, tables(nav_history=rows))
    assert returns_df.collect() == [(1, day("2024-01-04"), 10, 8, 3, 25)]


def test_calendar_year_return_uses_prior_year_close_only_if_available(spark, tables):
    navs = {"2020-12-31": 4.0, "2021-06-30": 5.0, "2023-01-02": 10.0, "2023-12-29": 5.0}
    returns_df = performance.calendar_year_returns(
        spark, tables(nav_history=series(1, navs))
    )
    actual = sorted(
        collect_rows(returns_df, "nav_year", "base_nav", "return_percentage")
    )
    assert actual == [(2020, 4, 0), (2021, 4, 25), (2023, 10, -50)]


def test_trailing_returns_include_both_bounds_and_annualise_only_whole_years(
    spark, tables
):
    navs = {"2023-01-01": 1.0, "2024-01-01": 2.0, "2024-12-01": 5.0, "2024-12-31": 4.0}
    data_dir = tables(nav_history=series(1, navs | {"2025-01-01": 9.0}))
    returns_df = performance.trailing_returns(spark, data_dir)
    assert sorted(
        collect_rows(
            returns_df, "lookback_days", "return_percentage", "annual_percentage"
        )
    ) == [
        (30, -20, None),
        (365, 100, approx(100)),
        (1095, 300, approx(100)),
        (1825, 300, approx(100)),
    ]


def test_rolling_year_return_requires_start_price_within_one_week(spark, tables):
    navs = {"2023-01-08": 4.0, "2023-12-31": 9.0, "2024-01-01": 3.0, "2024-01-08": 6.0}
    data_dir = tables(nav_history=series(1, navs | {"2024-01-09": 9.0}))
    assert performance.rolling_year_returns(spark, data_dir).collect() == [
        (1, 2, 1, -25, 12.5, 50)
    ]


def test_risk_metrics_for_alternately_doubling_and_halving_price(spark, tables):
    data_dir = tables(nav_history=daily(1, [1, 2] * 15 + [1]) + daily(2, [1, 2] * 15))
    volatility = 0.75 * sqrt(30 / 29 * 252)
    expected = (
        1,
        30,
        volatility,
        sqrt(252 * 0.125),
        252 * 0.25 / volatility,
        -0.5,
        -0.5,
    )
    (risk_row,) = performance.scheme_risk(spark, data_dir).collect()
    assert tuple(risk_row) == approx(expected)


def test_max_drawdown_spans_last_peak_to_first_trough(spark, tables):
    data_dir = tables(nav_history=daily(1, [8, 8, 4, 6, 4, 8, 7]) + daily(2, [1, 1, 2]))
    assert sorted(performance.max_drawdown(spark, data_dir).collect()) == [
        (1, 50, day("2024-01-02"), day("2024-01-03"), day("2024-01-06")),
        (2, 0, None, None, None),
    ]


def test_nav_series_keeps_duplicates_and_sorts_null_prices_last(spark, tables):
    rows = daily(100035, [inf, 1]) + daily(100035, [3, 1])
    rows += [make_price_row(100035, None, 1.0), *daily(2, [1])]
    points_df = charts.scheme_nav_series(spark, tables(nav_history=rows))
    assert sorted(collect_rows(points_df, "point_number", "nav")) == [
        (1, 3),
        (2, None),
        (3, 1),
        (4, 1),
    ]


def test_monthly_bars_deduplicate_daily_prices(spark, tables):
    rows = daily(1, [2, 7, 3, 5], first="2024-01-29") + daily(
        1, [2], first="2024-01-29"
    )
    assert sorted(
        charts.monthly_nav_bars(spark, tables(nav_history=rows)).collect()
    ) == [
        (1, day("2024-01-01"), 2, 7, 2, 3, 4, 3),
        (1, day("2024-02-01"), 5, 5, 5, 5, 5, 1),
    ]


def test_moving_averages_are_null_until_window_is_full(spark, tables):
    data_dir = tables(nav_history=daily(1, range(1, 367)))
    rows = sorted(charts.moving_averages(spark, data_dir).collect())
    assert [rows[n][3:] for n in (48, 49, 199, 364, 365)] == [
        (None, None, 49, 1),
        (approx(25.5), None, 50, 1),
        approx((175.5, 100.5, 200, 1)),
        approx((340.5, 265.5, 365, 1)),
        approx((341.5, 266.5, 366, 2)),
    ]


def test_forward_fill_is_limited_to_fourteen_days(spark, tables):
    data_dir = tables(nav_history=series(1, {"2024-01-01": 1.0, "2024-01-20": 2.0}))
    rows = sorted(charts.forward_filled_nav(spark, data_dir).collect())
    expected = [(1, 1, False), *((n, 1, True) for n in range(2, 16)), (20, 2, False)]
    assert [(row.calendar_date.day, row.nav, row.is_filled) for row in rows] == expected


def test_category_index_compounds_median_return(spark, tables):
    data_dir = tables(
        nav_history=daily(1, [1, 2, 3])
        + daily(2, [1, 4, 2])
        + daily(3, [1, 9])
        + daily(4, [1, 9]),
        scheme_metadata=[
            make_metadata_row(1),
            make_metadata_row(2),
            make_metadata_row(3),
            make_metadata_row(4, category=None),
        ],
    )
    index_rows = sorted(comparisons.category_index(spark, data_dir).collect())
    assert [row[2:] for row in index_rows] == [(3, 4, approx(400)), (2, 1, approx(400))]


def test_beta_is_two_when_returns_are_twice_category_median(spark, tables):
    data_dir = tables(
        nav_history=daily(1, [1, 2] * 30 + [1]) + daily(2, [1] * 61),
        scheme_metadata=[make_metadata_row(1), make_metadata_row(2)],
    )
    tracking_error = 0.375 * sqrt(60 / 59 * 252)
    betas = sorted(comparisons.beta_to_category(spark, data_dir).collect())
    assert [row[2:] for row in betas] == [
        approx((60, 2, tracking_error)),
        approx((60, 0, tracking_error)),
    ]


def test_fund_house_and_category_rankings_break_ties_by_code_and_keep_null_groups(
    spark, tables
):
    data_dir = tables(
        nav_history=daily(1, [2, 1])
        + daily(2, [1, 2])
        + daily(3, [1, 2])
        + daily(4, [0, 2]),
        scheme_metadata=[
            make_metadata_row(1),
            make_metadata_row(2),
            make_metadata_row(3, None, None),
            make_metadata_row(4),
        ],
        schemes=[(code, "a") for code in range(1, 5)],
    )
    assert set(comparisons.fund_house_returns(spark, data_dir).collect()) == {
        ("category", "A", "Debt", 2, 1, 25, 100, 2),
        ("category", None, None, 1, 0, 100, 100, 3),
        ("house", "A", None, 2, 1, 25, 100, 2),
        ("house", None, None, 1, 0, 100, 100, 3),
        ("all", None, None, 3, 1, 100, 100, 2),
    }
    assert set(rankings.top_returns_by_category(spark, data_dir).collect()) == {
        ("Debt", 1, 2, "a", 100),
        ("Debt", 2, 1, "a", -50),
        (None, 1, 3, "a", 100),
    }


def test_overtaken_top_performer_changes_quartile_but_keeps_historical_rank(
    spark, tables
):
    year_ends = ["2021-12-31", "2022-12-31", "2023-12-31"]
    data_dir = tables(
        nav_history=series(1, dict(zip(year_ends, [1.0, 2.0, 2.0])))
        + series(2, dict(zip(year_ends, [1.0, 1.0, 3.0]))),
        scheme_metadata=[make_metadata_row(1), make_metadata_row(2)],
    )
    transitions = sorted(comparisons.quartile_persistence(spark, data_dir).collect())
    assert transitions == [("Debt", 1, 3, 1, 1), ("Debt", 3, 1, 1, 1)]
    top_performers = sorted(
        rankings.top_returns_each_year(spark, data_dir, count=1).collect()
    )
    assert top_performers == [(2021, 1, 1, 0), (2022, 1, 1, 100), (2023, 1, 2, 200)]


def test_direct_regular_gap_joins_on_fund_house_and_base_name_over_common_dates(
    spark, tables
):
    names = ["Oak (Direct)", "OAK - regular", "Oak Regular Direct"]
    data_dir = tables(
        nav_history=daily(1, [9, 1, 3, 9])
        + [
            row for code in (2, 3, 4) for row in daily(code, [1, 2], first="2024-01-02")
        ],
        scheme_metadata=[
            make_metadata_row(code, name=name) for code, name in enumerate(names, 1)
        ]
        + [make_metadata_row(4, house="B", name="Oak Regular")],
    )
    expected = (1, 2, day("2024-01-02"), day("2024-01-03"), 3, 2, 1.5)
    assert comparisons.direct_regular_gap(spark, data_dir).collect() == [expected]


def test_backtest_holds_prior_month_top_performer_even_if_its_prices_end(spark, tables):
    # The September 2024 lookback window starts on 2019-10-02; October's starts a month later.
    top_navs = {
        "2019-10-01": 99.0,
        "2019-10-02": 1.0,
        "2024-09-30": 4.0,
        "2024-10-15": 2.0,
    }
    other_navs = {"2024-09-02": 1.0, "2024-10-31": 2.0, "2024-12-31": 8.0}
    data_dir = tables(nav_history=series(2, top_navs) + series(1, other_navs))
    assert sorted(rankings.backtest_top_picks(spark, data_dir, count=1).collect()) == [
        (day("2019-11-01"), 1, 1, 1, 100, 100),
        (day("2024-10-01"), 1, 0.5, 1.25, approx(50), approx(125)),
        (day("2024-11-01"), 1, 1, 1, approx(50), approx(125)),
    ]
    backtest_rows = sorted(rankings.backtest_top_picks(spark, data_dir).collect())
    assert [row.new_holdings for row in backtest_rows] == [1, 2, 0]
