"""Test return ranking rules on synthetic prices, and monthly investment yield against bisection."""

import itertools
import math
import random
from collections import Counter
from datetime import date

import pytest

from navledger.plans import rankings
from navledger.plans.performance import monthly_investment_yield
from navledger.plans.shared_sql import PRICES
from tests.sql_comparison import run_sql
from tests.support import make_price_row, collect_rows

SERIES = {
    101: [("2020-01-01", 5.0), ("2020-01-02", 10.0), ("2024-12-31", 25.0)],
    102: [("2020-01-01", 10.0), ("2020-01-06", 20.0), ("2024-12-30", 30.0)],
    103: [("2024-06-03", 8.0), ("2024-12-31", 6.0)],
    104: [("2018-01-01", 10.0), ("2019-12-31", 40.0)],
    105: [("2022-03-01", 12.0), (None, 99.0)],
    106: [("2020-01-02", 0.0), ("2024-12-31", 9.0)],
    107: [("2020-01-02", 1.0), ("2024-12-31", 9.0)],
    108: [("2020-01-02", 10.0), ("2024-12-31", 20.0), ("2024-12-31", 20.0)],
    109: [("2020-01-02", 4.0), ("2025-01-02", 7.0)],
    110: [("2020-01-02", 4.0), ("2024-12-30", 8.0), ("2024-12-31", math.nan)],
}


@pytest.fixture
def data_dir(tables):
    return tables(
        nav_history=[
            make_price_row(code, *point)
            for code, points in SERIES.items()
            for point in points
        ],
        schemes=[(code, "Fund") for code in SERIES if code != 107],
    )


def collect_ranking(df) -> list[tuple]:
    return [(row.scheme_code, row.return_percentage) for row in df.collect()]


def test_top_returns_handles_edge_cases(spark, data_dir):
    assert collect_ranking(rankings.top_returns(spark, data_dir, count=20)) == [
        (101, 150),  # Lookback start date is inclusive
        (108, 100),  # Duplicate rows are ranked once
        (109, 75),  # Latest price may be after the as-of date
        (102, 50),  # Start price is the first in the window, not the nearest by date
        (105, 0),  # Only one price has a non-null date
        (103, -25),  # History is shorter than the lookback
        (106, None),  # Start price is zero
        (110, None),  # Invalid latest price does not fall back to an earlier one
    ]


def test_as_of_date_and_lookback_determine_start_date(spark, data_dir):
    ranking_df = rankings.top_returns(
        spark, data_dir, date(2020, 1, 31), lookback_days=30, count=2
    )
    assert collect_ranking(ranking_df) == [(101, 400), (102, 200)]


def test_deduplicates_daily_prices_by_latest_load_then_highest_nav(spark, tables):
    loads = [
        (50.0, "2024-12-02"),
        (8.0, "2024-12-03"),
        (10.0, "2024-12-03"),
        (None, "2024-12-03"),
    ]
    rows = [make_price_row(1, "2020-01-02", *load) for load in loads] + [
        make_price_row(1, "2024-12-31", 11.0)
    ]
    data_dir = tables(nav_history=rows, schemes=[(1, "Fund")])
    assert collect_ranking(rankings.top_returns(spark, data_dir)) == [(1, 10)]


@pytest.mark.parametrize(
    ("start_sign", "latest_sign"), [(1, 1), (1, -1), (-1, 1), (-1, -1)]
)
def test_top_returns_keep_ties_matches_brute_force(
    spark, tables, start_sign, latest_sign
):
    rng = random.Random(2)
    start_navs = [start_sign * rng.randint(1, 900) / 8 for _ in range(40)]
    latest_navs = [latest_sign * rng.randint(1, 900) / 8 for _ in range(40)]
    data_dir = tables(
        nav_history=[
            make_price_row(1, "2020-01-02", nav) for nav in [*start_navs, 0.0, None]
        ]
        + [make_price_row(1, "2024-12-31", nav) for nav in latest_navs],
        schemes=[(1, "b"), (1, "a")],
    )
    combinations = sorted(
        (
            (1, name, (end - start) / start * 100)
            for start, end, name in itertools.product(start_navs, latest_navs, "ab")
        ),
        key=lambda row: (-row[2], row[1]),
    )
    ranking_df = rankings.top_returns_keep_ties(spark, data_dir, count=9)
    assert collect_rows(ranking_df) == Counter(combinations[:9])


def test_adjusted_ranking_corrects_decimal_errors_and_unit_changes(spark, tables):
    dates = ["2020-01-02", "2022-01-03", "2023-01-02", "2024-12-31"]
    navs = {
        1: [10.0, 11.0, 12.0, 130.0],
        2: [10.0, 1.1, 1.2, 1.5],
        3: [10.0, 110.0, 12.0, 14.0],
    }
    data_dir = tables(
        nav_history=[
            make_price_row(code, dates[n], navs[code][n])
            for code in navs
            for n in range(4)
        ],
        schemes=[(code, "Fund") for code in navs],
    )
    rows = rankings.top_returns_adjusted(spark, data_dir).collect()
    assert [(row.scheme_code, row.corrections) for row in rows] == [
        (2, 1),
        (3, 2),
        (1, 1),
    ]
    assert [row.return_percentage for row in rows] == pytest.approx([50, 40, 30])


def test_crash_or_long_term_gain_is_not_treated_as_unit_change(spark, tables):
    dates = ["2020-01-02", "2024-12-30", "2024-12-31"]
    navs = {1: [10.0, 10.0, 3.0], 2: [10.0, 40.0, 40.0], 3: [10.0, 10.0, 1010.0]}
    data_dir = tables(
        nav_history=[
            make_price_row(code, dates[n], navs[code][n])
            for code in navs
            for n in range(3)
        ],
        schemes=[(code, "Fund") for code in navs],
    )
    rows = rankings.top_returns_adjusted(spark, data_dir).collect()
    assert [(row.scheme_code, row.corrections) for row in rows] == [
        (2, 0),
        (3, 1),
        (1, 0),
    ]
    assert [row.return_percentage for row in rows] == pytest.approx([300, 1, -70])


def expected_monthly_plan(dates: list[date], navs: list[float]) -> tuple:
    purchases = {}
    for nav_date, nav in zip(dates, navs, strict=True):
        purchases.setdefault(
            (nav_date.year, nav_date.month), ((dates[-1] - nav_date).days / 365, nav)
        )
    final_value = sum(1000 / nav * navs[-1] for _, nav in purchases.values())
    low, high = 1e-30, 1e30
    for _ in range(80):
        growth = math.sqrt(low * high)
        too_low = (
            sum(1000 * growth**years for years, _ in purchases.values()) < final_value
        )
        low, high = (growth, high) if too_low else (low, growth)
    return (
        len(purchases),
        dates[-1],
        pytest.approx(final_value, rel=1e-9),
        pytest.approx(growth, rel=1e-9),
    )


def test_monthly_investment_yield_matches_bisection(spark, any_dir):
    series = run_sql(
        f"""WITH {PRICES}
        SELECT scheme_code, list(nav_date ORDER BY nav_date) AS days,
               list(nav ORDER BY nav_date) AS navs
        FROM prices WHERE year(nav_date) BETWEEN 2020 AND 2024 GROUP BY 1""",
        any_dir,
    )
    expected = {
        row["scheme_code"]: expected_monthly_plan(row["days"], row["navs"])
        for row in series.to_pylist()
    }
    actual = {
        row[0]: row[1:] for row in monthly_investment_yield(spark, any_dir).collect()
    }
    assert actual == {code: plan for code, plan in expected.items() if plan[0] >= 12}
