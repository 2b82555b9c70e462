"""A small market dataset of edge cases: ties, duplicates, nulls and malformed records.

All symbols, prices, API responses and deliberately corrupted lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from barloom.schema import CSV_HEADER, REPLY_HEADER
from tests.support import bar, assign_arrival_ids

SYMBOLS = (
    "QUVLOM",
    "AAA",
    "aaa",
    " AAA",
    "AAA\u00a0",
    "B'B",
    'C"C',
    "ЖБ.Ö",
    "D|E",
    "#F\\",
)

# Covers midnight, the DST gap on 2024-03-10, times whole hours apart, and fractional seconds.
TIMES_OF_DAY = (
    *(
        "00:00:00",
        "02:30:00",
        "09:30:00",
        "09:45:00",
        "10:00:00.500",
        "10:45:00",
        "10:52:07",
    ),
    *("10:52:40", "23:00:00", "23:59:59"),
)

VALID_LINE_PREFIX = "2024-03-10 02:30:00,1.5,2,1,1.25,100"
MALFORMED_LINES = (
    *(
        "",
        "   ",
        "\t",
        ",,,,,,",
        CSV_HEADER,
        "{,symbol",
        "x" * 9_000,
        '"' + 'a""b,' * 3_000,
    ),
    *(
        f"{VALID_LINE_PREFIX},{symbol}"
        for symbol in ("", '""', "AAA,", " AAA", '"A,B"', '"A""B"', '"AB', 'A"B')
    ),
    *(
        f"{VALID_LINE_PREFIX},{symbol}"
        for symbol in ('"A"B', '"A""', "unknown", "ЖБ.Ö", "AAA", "AAA")
    ),
    VALID_LINE_PREFIX,
    '"2024-03-22 09:30:00","1.5","","1","1.25","7","AAA"',
    *(
        f"{timestamp},1,1,1,1,1,AAA"
        for timestamp in (
            *("2024-02-29", "2023-02-29", "2024-02-30 10:00:00", "2024-03-01 24:00:00"),
            *(
                "2024-03-01 23:59:60",
                "2024-3-1 10:00:00",
                " 2024-03-01",
                "2024-03-01 10:00",
                "",
            ),
            *("2024-03-09T23:30:00.250+00:00", "2024-03-22T06:30:00.000-04:30"),
            *("2024-03-22T06:30:00+03:00", "2024-03-22T06:30:00.000Z"),
            "2024-03-22T06:30:00.000+03:75",
        )
    ),
    *(
        f"2024-03-22 09:30:00,1,{price},1,1,1,AAA"
        for price in "|-0.5|99999.9999|100000|1.23456|1.|.5|1e2| 1|+1|٣".split("|")
    ),
    *(
        f"2024-03-22 09:30:00,1,1,1,1,{volume},BIG"
        for volume in (
            *'|-5|+5|007|1.0| 1|"1,000"'.split("|"),
            10**18 - 1,
            10**18,
            10**19 - 1,
        )
    ),
)


def _generate_arrivals(
    rng: random.Random, first_day: datetime, days: int
) -> list[dict]:
    rows = []
    price_levels = dict.fromkeys(SYMBOLS, 100.0)
    for day in (first_day + timedelta(days=n) for n in range(days)):
        market_return = rng.gauss(0, 0.03)
        for index, symbol in enumerate(SYMBOLS):
            price_levels[symbol] *= (
                1 + market_return * (index % 3 > 0) + rng.gauss(0, 0.012)
            )
            if symbol != "QUVLOM" and (day.weekday() == 5 or rng.random() < 0.1):
                continue
            for time_of_day in rng.sample(TIMES_OF_DAY, rng.randint(1, 6)):
                bar_time = datetime.fromisoformat(f"{day:%Y-%m-%d} {time_of_day}")
                for _ in range(rng.choice((1, 1, 1, 2, 5))):
                    rows.append(
                        _generate_bar(
                            rng, symbol, bar_time, round(price_levels[symbol])
                        )
                    )
        rows.append(bar("FLAT", day + timedelta(hours=10), 5))
        for hour in range(rng.randint(1, 2)):
            close = rng.choice((0.0001, 1, 99999.9999))
            rows.append(
                bar("WILD", day + timedelta(hours=hour), close, rng.choice((1, 2**50)))
            )
    rows += [bar("AAA", "1970-01-01", 0, 0, loaded="2024-03-12")] * 3
    rows += [
        bar("VOID", first_day, None, None),
        bar("TIMELESS", None),
        bar("", first_day),
    ]
    rows += [
        bar("HUGE", first_day + timedelta(minutes=n), 99999.9999, 2**61)
        for n in range(2)
    ]
    rng.shuffle(rows)
    rows = assign_arrival_ids(rows)
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_second_store(rng: random.Random, first_store: list[dict]) -> list[dict]:
    """Copy recent rows, shifting, modifying or dropping some, and add a day unique to this store."""
    rows = [
        {
            **row,
            "arrival_id": None,
            "loaded_at": row["loaded_at"]
            + timedelta(minutes=rng.choice((-61, -60, 0, 60, 61))),
            "volume": rng.choice((row["volume"],) * 4 + (None, 7)),
        }
        for row in first_store
        if (row["bar_time"] or row["loaded_at"]) >= datetime(2024, 3, 9)
        and rng.random() < 0.8
    ]
    rows = assign_arrival_ids(
        [*rows, bar("AAA", "2024-03-12 11:11"), bar("NEW", "2024-03-30")]
    )
    return rows + rows[:15]


def _generate_bar(
    rng: random.Random, symbol: str, bar_time: datetime, level: int
) -> dict:
    def maybe_corrupt(value, *anomalies):
        return rng.choice(anomalies) if rng.random() < 0.06 else value

    return bar(
        maybe_corrupt(symbol, symbol, None),
        maybe_corrupt(bar_time, bar_time, None),
        maybe_corrupt(level + rng.choice((0, 0, 1)), None, 0, -level),
        maybe_corrupt(rng.choice((100, 100, 200)), None, 0, -50, 5_000),
        open=maybe_corrupt(level, None, 0, -level, 0.0001),
        high=maybe_corrupt(level + 1, None, level - 5),
        low=maybe_corrupt(level - 1, None, level + 5),
        loaded=bar_time
        + timedelta(minutes=rng.choice((-1, 600, 660, 660, 661, 2_000, 30_000))),
    )


def _generate_monthly_bars(rng: random.Random) -> list[dict]:
    rows = [
        _generate_bar(
            rng, symbol, datetime(year, month, day), rng.choice((100, 100, 110, 250))
        )
        for symbol in SYMBOLS[1:]
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
        for day in rng.choices((10, 28), k=rng.randint(0, 3))
    ]
    rows += [bar("FLAT", datetime(2023, month, 28), 5) for month in range(1, 13)]
    return [*rows, bar("AAA", "1970-01-01", 0, 0)]


def _lines() -> list[tuple]:
    body = [f"{VALID_LINE_PREFIX},AAA", f"{VALID_LINE_PREFIX}0,AAA"]
    raw_files = {
        "1710037800_AAA.csv": ([CSV_HEADER, *MALFORMED_LINES], 1),
        "1_A_B.csv.csv": ([CSV_HEADER, *body], 1),
        "2_with crlf.csv": ([CSV_HEADER, *body], 2),
        "3_reordered.csv": ([CSV_HEADER, *reversed(body)], 1),
        "4_marked.csv": (["\ufeff" + CSV_HEADER, *body], 1),
        "12345678901_headless.csv": (body, 1),
        "5_.csv": ([CSV_HEADER], 1),
        "notes.txt": ([CSV_HEADER], 1),
    }
    rows = []
    for file_name, (lines, newline_bytes) in raw_files.items():
        offset = 0
        for line in lines:
            rows.append((file_name, offset, line))
            offset += len(line.encode()) + newline_bytes
    return rows


def _generate_api_responses(rng: random.Random) -> list[tuple]:
    lines = [line.rpartition(",")[0] for line in MALFORMED_LINES]
    lines += [
        f"2024-03-{day} {time_of_day[:8]},{values}"
        for day in ("09", "10", "11")
        for time_of_day in TIMES_OF_DAY
        for values in (
            "1,2,0.5,1.5,10",
            ",,,,",
            '"1",2,1,1,5',
            "1,2,1,1,many",
            "1,2,1,1, 5",
        )
    ]
    lines += [f"2023-{month:02d}-28,1,2,0.5,1.5,10" for month in range(1, 13)] * 3
    error_bodies = (
        None,
        "",
        "\n",
        '{"Note": 1}',
        "<html>",
        REPLY_HEADER,
        f"{REPLY_HEADER}\r\n\n",
    )
    rows = []
    for reply_id in range(-150, 0):
        newline = rng.choice(("\n", "\r\n"))
        first_line = rng.choice((REPLY_HEADER,) * 4 + (VALID_LINE_PREFIX,))
        body = newline.join([first_line, *rng.choices(lines, k=25)]) + rng.choice(
            ("", newline)
        )
        rows.append(
            (
                reply_id,
                rng.choice((*SYMBOLS, "UNWATCHED", "NEW")),
                rng.choice(
                    (None, "INTRADAY", "daily", "monthly", "MONTHLY", " MONTHLY")
                ),
                datetime(
                    2024, 3, rng.choice((10, 11)), rng.choice((0, 2, 23)), 30, 0, 500
                ),
                rng.choice(error_bodies) if reply_id % 3 == 0 else body,
            )
        )
    return rows + rows[:20]


def tables(days: int = 67, seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    watchlists = [",".join(SYMBOLS[:6]), ",".join(SYMBOLS[4:])]
    watchlists += ["AAA,,AAA, AAA,FLAT,WILD,NEW,", "", None, "VOID"]
    setting_changes = (
        *(
            ("interval_minutes", "30"),
            ("object_storage", "S3"),
            ("interval_minutes", "45"),
        ),
        *(("Interval_Minutes", "1"), ("object_storage ", "tape")),
        ("time_series_interval", "Monthly"),
    )
    first_store = _generate_arrivals(
        rng, datetime(2024, 3, 17) - timedelta(days=days), days
    )
    return {
        "time_series": first_store,
        "time_series_s3": _generate_second_store(rng, first_store),
        "monthly_series": _generate_monthly_bars(rng),
        "bronze_lines": _lines(),
        "provider_replies": _generate_api_responses(rng),
        "watchlists": list(enumerate(watchlists, start=-len(watchlists))),
        "app_settings": [
            (change_id, *change) for change_id, change in enumerate(setting_changes)
        ],
    }
