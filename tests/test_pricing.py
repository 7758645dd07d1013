"""Test the wide price table on synthetic API responses against hand-computed results."""

from collections import Counter
from datetime import date, datetime

import pytest

from navledger.plans import pricing
from navledger.sources.exports import get_published_table_name
from tests.support import document, collect_rows, write_tables

EARLY = datetime(2025, 1, 6)
LATE = datetime(2025, 1, 7)
POINTS = [
    ("1-1-2010", 4),
    ("31-12-2009", "3.5"),
    ("01-01-2009", "N.A."),
    ("31-12-2008", 1),
]
RESPONSES = [
    # Scheme 1: the later response is used despite its lower ID; failures never supersede it.
    (9, EARLY, "/mf/1", 200, document(1, ("1-6-2009", 99), fund_house="Old")),
    (2, LATE, "/mf/1", 200, document(77, *POINTS, fund_house="A ")),
    (3, LATE, "/mf/1", 503, document(1, ("1-6-2009", 99))),
    (4, LATE, "/mf/1", 200, '{"data": [{"da'),
    (5, LATE, "/mf/1/latest", 200, document(1, ("1-6-2009", 99))),
    # Scheme 0: the higher ID breaks the timestamp tie, even though that response is empty.
    (6, LATE, "/mf/0", 200, document(0, ("1-6-2009", 99))),
    (7, LATE, "/mf/0", 200, document(0)),
    (8, LATE, "/mf/2", 200, '{"data": [{"date": "30-2-2009", "nav": 7}, {"nav": 7}]}'),
    (10, LATE, "/mf/3", None, None),
    (11, LATE, "/mf/3", 200, '{"meta": {}}'),
    (12, LATE, "/mf/3/latest", 404, ""),
]
EXPECTED_ROWS = [
    (date(2010, 1, 1), 4.0, 1, "A ", None, None, None),
    (date(2009, 12, 31), 3.5, 1, "A ", None, None, None),
    (date(2009, 1, 1), None, 1, "A ", None, None, None),
    (date(2008, 12, 31), 1.0, 1, "A ", None, None, None),
    *[(None, 7.0, 2, None, None, None, None)] * 2,
]
FAILURES = [
    (3, 1, 503, "http_503"),
    (4, 1, 200, "bad_json"),
    (7, 0, 200, "empty_data"),
    (10, 3, None, "timeout"),
    (11, 3, 200, "no_data"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    responses = [(*response[:4], 5, response[4]) for response in RESPONSES]
    return write_tables(tmp_path_factory.mktemp("replies"), nav_responses=responses)


def test_pricing_frame_uses_latest_histories_and_writes_failures(
    spark, data_dir, store_dir
):
    assert collect_rows(
        pricing.build_pricing_frame(spark, data_dir, store_dir)
    ) == Counter(EXPECTED_ROWS)
    assert (
        sorted(spark.table(get_published_table_name(store_dir)).collect()) == FAILURES
    )


def test_history_requests_without_prices_are_reported_as_failures(spark, data_dir):
    assert (
        sorted(pricing.failed_history_requests(spark, data_dir).collect()) == FAILURES
    )


def test_counts_non_null_values_per_column(spark, data_dir):
    assert pricing.pricing_column_counts(spark, data_dir).collect() == [
        (4, 5, 6, 4, 0, 0, 0)
    ]


def test_year_filter_includes_first_and_last_day(spark, data_dir):
    assert collect_rows(pricing.pricing_for_year(spark, data_dir)) == Counter(
        EXPECTED_ROWS[1:3]
    )


def test_preview_orders_by_scheme_and_position_and_skips_empty_history(spark, data_dir):
    expected = [
        (*row, position)
        for row, position in zip(EXPECTED_ROWS[:5], [0, 1, 2, 3, 0], strict=True)
    ]
    assert pricing.preview_pricing(spark, data_dir).collect() == expected
    assert pricing.preview_pricing(spark, data_dir, count=1).collect() == expected[:1]
