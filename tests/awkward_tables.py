"""Generators for small test tables with a high rate of edge cases. All data is synthetic.

The tables cover ties of every kind, codes that exceed 32 bits, constant series, null keys, invalid
prices, names that stress CSV parsing, and deliberately malformed documents.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta

CODES = [100035, 5, 10**17 + 5, *range(2**31, 2**31 + 21)]
NAMES = [
    None,
    "",
    " padded ",
    'Alder "Plus", Growth',
    "two\nlines",
    "windows\r\nlines",
    "back\\slash\\",
    "#hash",
    "निधि",
    "￮",
    "😀",
]
PLAN_NAMES = [
    "Alder Direct",
    "alder, REGULAR",
    "Direct-Alder",
    "Regular Älder",
    "direct",
    None,
]
HOUSES = ["Alder", "Alder", "Alder", "Alder ", None]
CATEGORIES = ["Equity", "Equity", "Equity", "EQUITY", "", None]
BAD_PRICES = [None, 0.0, -3.0, math.nan, math.inf, -math.inf]
PRICE_TEXTS = [
    "10.5",
    11.25,
    12,
    " 9 ",
    "1e1",
    "-1",
    "0",
    ".5",
    "N.A.",
    "NaN",
    "1,204.5",
    "",
    None,
]
DATE_TEXTS = [
    "31-12-2024",
    "1-1-2009",
    "31-12-2009",
    "01-01-2010",
    "30-12-2024",
    "2-01-2020",
    None,
]
BAD_DATES = ["31-02-2024", "", "2024-12-31", "1-1-24", " 1-1-2024"]
BAD_BODIES = [
    "",
    "<html>",
    '{"meta": {"scheme_code"',
    "[]",
    "null",
    "7",
    "{}",
    '{"data": 5} x',
]
FIRST_CRAWL = datetime(2025, 1, 6)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    codes = [*CODES, None]
    return {
        "nav_history": _generate_nav_history(rng),
        "schemes": [(rng.choice(codes), rng.choice(NAMES)) for _ in range(60)],
        "scheme_metadata": [
            (
                code,
                rng.choice(HOUSES),
                "Open",
                rng.choice(CATEGORIES),
                rng.choice(PLAN_NAMES),
            )
            for code in CODES[:-2] + [77]
        ],
        "historical_data_status": [
            (rng.choice(codes), rng.choice([True, True, False, None]))
            for _ in range(25)
        ],
        "list_responses": _generate_list_responses(rng),
        "crawl_messages": _generate_crawl_messages(rng),
        "nav_responses": _generate_nav_responses(rng),
        "landed_files": _generate_landed_files(rng),
        "csv_files": _generate_csv_files(rng),
    }


def _generate_nav_history(rng: random.Random) -> list[tuple]:
    calendar = [date(2019, 10, 1) + timedelta(days=n) for n in range(1935)]
    market_returns = [rng.gauss(0, 0.01) for _ in calendar]
    load_dates = [date(2024, 12, 31), date(2025, 1, 1), date(2025, 1, 6)]
    rows = []
    for scheme_idx, code in enumerate([None, *CODES[:-1]]):
        start = rng.choice([0, 0, 93, rng.randrange(1500)])
        end = rng.choice([len(calendar), 1919, rng.randrange(start + 1, len(calendar))])
        gap_start = rng.randrange(len(calendar))
        noise_std = rng.choice([0.001, 0.0025, 0.02])
        nav = 10.0
        for n in range(start, end, rng.choice([2, 2, 2, 5, 7])):
            if scheme_idx % 7 != 6:
                nav = round(
                    nav * math.exp(market_returns[n] + rng.gauss(0, noise_std)), 3
                )
            if gap_start <= n < gap_start + rng.choice([13, 14, 15, 90]):
                continue
            versions = [nav]
            while rng.random() < (0.7 if n in (93, 94, 95) or n > end - 3 else 0.02):
                versions.append(rng.choice([nav, nav, nav + 0.001, *BAD_PRICES]))
            if scheme_idx % 5 == 4 and rng.random() < 0.01:
                versions = [nav * rng.choice([0.1, 2, 10])]
            nav_date = calendar[n] if rng.random() > 0.005 else None
            rows += [
                (code, nav_date, v, rng.random() < 0.2, rng.choice(load_dates))
                for v in versions
            ]
    rows.append((77, None, 1.0, True, load_dates[0]))
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random, start: datetime, days: int) -> datetime:
    """Sample a timestamp from a coarse grid, so that ties and gaps of exactly one day occur."""
    jitter = timedelta(microseconds=rng.choice([0, 0, 1, 999_999, 1_000_000]))
    return start + timedelta(hours=rng.randrange(0, 24 * days, 8)) + jitter


def _generate_response_body(rng: random.Random, code: int) -> str:
    if rng.random() < 0.12:
        return rng.choice(BAD_BODIES)
    meta = {
        "scheme_code": rng.choice(
            [code] * 6 + [str(code)] * 3 + [code + 1, f"{code}.0", None]
        ),
        "scheme_name": rng.choice(NAMES),
        "fund_house": rng.choice(HOUSES),
        rng.choice(["scheme_type", "Scheme_Type"]): "Open",
        "scheme_category": rng.choice(CATEGORIES),
    }
    data = [
        {"date": rng.choice(DATE_TEXTS), "nav": rng.choice(PRICE_TEXTS)}
        for _ in range(rng.randrange(6))
    ]
    if rng.random() < 0.2:
        malformed = [
            {"date": rng.choice(BAD_DATES)},
            {"note": {"deep": 1}},
            None,
            5,
            [1],
            {"date": 7},
        ]
        data.insert(rng.randint(0, len(data)), rng.choice(malformed))
    fields = [
        ("meta", rng.choice([meta] * 15 + [None, [meta], "meta"])),
        ("data", rng.choice([data] * 15 + [None, {"date": "1-1-2009"}, "[]"])),
        ("status", None),
    ]
    rng.shuffle(fields)
    return json.dumps(
        dict(fields), indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _generate_list_responses(rng: random.Random) -> list[tuple]:
    def generate_entry():
        code = rng.choice(CODES)
        raw_code = rng.choice([code] * 5 + [str(code), "n/a", None, -1])
        name = rng.choice(NAMES[:2] + NAMES[3:4] * 6 + NAMES)
        complete_entry = {"schemeName": name, "schemeCode": raw_code}
        return rng.choice([complete_entry] * 20 + [{"schemeCode": code}, None, 3])

    bad_pages = {4: (200, "[]"), 7: (None, None), 11: (200, '[{"schemeCode": 5}] x')}
    pages = []
    for day in range(3, 12):
        responses = [
            (200, json.dumps([generate_entry() for _ in range(9)])) for _ in range(4)
        ]
        responses += [bad_pages[day]] if day in bad_pages else []
        pages += [(date(2025, 1, day), *response) for response in responses]
    rng.shuffle(pages)
    return [(response_id, *page) for response_id, page in enumerate(pages)]


def _generate_crawl_messages(rng: random.Random) -> list[tuple]:
    messages = []
    for message_id in range(150):
        code = rng.choice(CODES[:3] * 8 + CODES)
        task = {
            "scheme_code": rng.choice([str(code)] * 6 + [code, "x", None, "1" * 19]),
            "crawl_historical": rng.choice([True, True, False, None, "true", 1]),
        }
        body = rng.choice(
            [json.dumps(task)] * 8 + [rng.choice(BAD_BODIES), json.dumps([task])]
        )
        messages += [
            (message_id, _random_timestamp(rng, FIRST_CRAWL, 3), body)
        ] * rng.choice([1, 1, 3])
    rng.shuffle(messages)
    return messages


def _generate_nav_responses(rng: random.Random) -> list[tuple]:
    responses = []
    for response_id in range(350):
        code = rng.choice(CODES[:3] * 4 + CODES)
        path = f"/mf/{code}" + rng.choice(
            ["", "", "", "/latest", "/latest", "/latest", "/", "\n"]
        )
        status = rng.choice([200] * 7 + [None, 404, 429, 503])
        body = rng.choice([_generate_response_body(rng, code)] * 20 + [None])
        responses.append(
            (
                response_id,
                _random_timestamp(rng, FIRST_CRAWL, 3),
                path,
                status,
                response_id % 90,
                body,
            )
        )
    return responses


def _generate_landed_files(rng: random.Random) -> list[tuple]:
    suffixes = [".json"] * 8 + ["_2025-01-01.live.json", "_2025-01-02.live.json"] * 4
    suffixes += [
        "_2025-02-30.live.json",
        "_2025-1-1.live.json",
        ".live.json",
        ".JSON",
        ".json\n",
    ]
    files = []
    for file_id in range(220):
        code = rng.choice(CODES[:3] * 4 + CODES)
        name = rng.choice([""] * 9 + ["0"]) + str(code) + rng.choice(suffixes)
        files.append(
            (
                file_id,
                name,
                _random_timestamp(rng, datetime(2025, 1, 1), 3),
                _generate_response_body(rng, code),
            )
        )
    return files


def _generate_csv_files(rng: random.Random) -> list[tuple]:
    codes = [*CODES, "None", "", "-5", " 5", "1" * 19]
    dates = ["2022-02-28"] * 4 + ["2022-02-30", "2022-2-8", "2022-02-28 ", ""]
    column_values = {
        "schemes": [codes, NAMES],
        "historical_data_status": [codes, ["true", "FALSE", "t", "1", "", " true"]],
        "nav_history": [codes, dates, [*PRICE_TEXTS, "1e999", "1d", "Infinity"]],
        "scheme_metadata": [HOUSES, NAMES, CATEGORIES, codes, NAMES],
    }
    files = []
    for file_id in range(60):
        folder = rng.choice(list(column_values))
        buffer = io.StringIO()
        records = [["header", "line"]]
        for _ in range(rng.randrange(6)):
            fields = [rng.choice(values) for values in column_values[folder]] + [
                "extra"
            ]
            records.append(fields[: rng.choice([-1, -1, -1, -2, 0, 9])])
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(records)
        content = (
            buffer.getvalue().rstrip("\r\n")
            if rng.random() < 0.3
            else buffer.getvalue()
        )
        files.append((f"{folder}/{file_id}{rng.choice(['', '.live'])}.csv", content))
    return files + [
        ("nav_history_old/1.csv", "a\n1,2022-01-01,1"),
        ("nav_history/empty.csv", ""),
    ]
