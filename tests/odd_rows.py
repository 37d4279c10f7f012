"""A small synthetic dataset covering all known edge cases. All names, values and malformed records are test data."""

import math
import random
from datetime import datetime, timedelta

SKEWED_CITY = "Crowded"

CITY_ENTRIES = [
    (SKEWED_CITY, "Northland", "America/New_York"),
    ("Twice", "Northland", "PST"),
    ("Twice", "Northland", "PST"),
    ("Border", "Northland", "Asia/Kolkata"),
    ("Border", "South, the", "Australia/Lord_Howe"),
    ("Two Zones", "South, the", "GMT+2"),
    ("Two Zones", "South, the", "GMT-03:30"),
    (' "Quoted", \\ and spaced ', "South, the", "+02:00"),
    ("Line\nBreak", "Ünï/cöde=%", "europe/rome"),
    ("Zürich", "Ünï/cöde=%", "Pacific/Kiritimati"),
    ("zürich ", "Ünï/cöde=%", "UTC"),
    ("\U0001f327" + "long" * 70, "Northland", "GMT+20"),
    ("Ａ", "Northland", "Africa/Casablanca"),
    ("No Country", None, "UTC"),
    ("No Zone", "Northland", ""),
    ("Silent", "Nowhere", "UTC"),
    ("", "Northland", "UTC"),
    (None, None, None),
]
UNLISTED_CITIES = ["Unlisted", "ZU\u0308RICH", " twice"]

BAD_DATETIMES = [
    None,
    "",
    "2016-02-30 10:00:00",
    "2016-03-01T10:00:00",
    "2016-03-01",
    "2016-03-01 24:00:00",
    "2016-03-01 10:00:60",
    "2016-03-01 10:00:0Z",
    " 2016-03-01 10:00:00",
    "2016-03-01 10:00:00\n",
    "2016-3-1 1:0:0+1:00",
    "٢٠١٦-03-01 10:00:00",
]
BAD_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "-Infinity",
    "inf",
    "280,1",
    "n/a",
    "1e999",
    "12f",
    "0x1p3",
    "\t280",
    "2 8",
]
EDGE_CASE_NUMBERS = ["-999", " 280.10 ", "+281.", "2.82e2", ".5", "0", "-0.0", "1E+5"]

# Timestamps around New York DST transitions, a leap day, a year boundary and the Unix epoch.
EDGE_CASE_TIMES = [
    "2016-03-13 02:30:00",
    "2016-03-13 06:59:59",
    "2016-03-13 07:00:00",
    "2016-11-06 05:30:00",
    "2016-11-06 06:30:00",
    "2016-02-29 23:59:59",
    "2016-12-31 23:30:00",
    "2017-01-01 03:00:00",
    "1969-12-31 22:59:59",
    "1970-01-01 00:00:00",
]

_DESCRIPTION_TEXTS = ["sky is clear"] * 4 + [
    "rain",
    "rain",
    "Sky Is Clear ",
    'fog, "thick"',
    " ",
    "Névé",
    "#1",
]
_BASELINE_VALUES = {"temperature": 278, "humidity": 60, "pressure": 1010}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every dataset. One duplicated row of the skewed city is about a third of each reading table."""
    rng = random.Random(7)
    reading_keys = _make_timestamp_city_pairs(rng)
    tables = {
        name: _make_numeric_rows(rng, reading_keys, baseline)
        for name, baseline in _BASELINE_VALUES.items()
    }
    tables["weather_description"] = _make_description_rows(rng, reading_keys)
    derived = {
        "csv_lines": _make_csv_lines(rng, tables),
        "temperature_updates": _make_update_rows(rng, tables["temperature"]),
    }
    for name, rows in tables.items():
        derived[f"joined_{name}"] = _make_prejoined_rows(
            rng, rows, numeric=name in _BASELINE_VALUES
        )
    derived["zoned_temperature"] = [
        (*row[:3], row[4]) for row in derived["joined_temperature"]
    ]
    return {"city_attributes": CITY_ENTRIES, **tables, **derived}


def _make_timestamp_city_pairs(rng: random.Random) -> list[tuple[datetime, str]]:
    reading_keys = []
    for city in dict.fromkeys(
        [
            *(entry[0] for entry in CITY_ENTRIES if entry[0] != "Silent"),
            *UNLISTED_CITIES,
        ]
    ):
        reading_keys += [
            (datetime.fromisoformat(text), city) for text in EDGE_CASE_TIMES
        ]
        for month in range(24):
            time = datetime(
                2016 + month // 12,
                month % 12 + 1,
                rng.randint(1, 28),
                rng.randrange(24),
            )
            for _ in range(30 if city == SKEWED_CITY else 6):
                time += timedelta(
                    seconds=rng.choice(
                        [0, 1, 1799, 3600, 3600, 3 * 3600, 6 * 3600, 86400]
                    )
                )
                reading_keys.append((time, city))
    return reading_keys


def _make_numeric_rows(
    rng: random.Random, reading_keys: list[tuple[datetime, str]], baseline: int
) -> list[tuple]:
    rows = [
        (
            str(time),
            city,
            f"{baseline - 9 * math.cos(time.month / 1.91) + rng.gauss(0, 3):.5f}",
        )
        for time, city in reading_keys
        if rng.random() < 0.9
    ]
    rows += [
        (*rng.choice(rows)[:2], text) for text in EDGE_CASE_NUMBERS * 2 + BAD_NUMBERS
    ]
    rows += [(text, SKEWED_CITY, str(baseline)) for text in BAD_DATETIMES]
    rows += [
        (f"2018-01-{day:02d} 12:00:00", "Twice", str(baseline + 30))
        for day in range(1, 32)
    ]
    rows += [
        (f"2017-08-{day} 12:00:00", "Border", str(baseline + 20 + day))
        for day in (10, 11, 12, 14)
    ]
    rows += [("2017-07-01 17:00:00", SKEWED_CITY, str(baseline + 5))] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_description_rows(
    rng: random.Random, reading_keys: list[tuple[datetime, str]]
) -> list[tuple]:
    rows = [
        (str(time), city, rng.choice(_DESCRIPTION_TEXTS))
        for time, city in reading_keys
        if rng.random() < 0.9
    ]
    for city, hours in ((SKEWED_CITY, range(24)), ("Twice", range(10, 20))):
        days = [
            datetime(2016, month, day) for month in (3, 4, 5) for day in range(1, 18)
        ]
        rows += [
            (str(day.replace(hour=hour)), city, "sky is clear")
            for day in days
            for hour in hours
        ]
    rows += [(text, SKEWED_CITY, "rain") for text in BAD_DATETIMES]
    rows += [(EDGE_CASE_TIMES[0], SKEWED_CITY, text) for text in (None, "")]
    rows += [("2017-07-01 17:00:00", SKEWED_CITY, "rain")] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_prejoined_rows(
    rng: random.Random, rows: list[tuple], numeric: bool
) -> list[tuple]:
    joined_rows = []
    for time, city, value in rows:
        _, country, zone = rng.choice(
            [entry for entry in CITY_ENTRIES if entry[0] == city] or CITY_ENTRIES
        )
        if not numeric:
            joined_rows.append((time, zone, city, value))
        elif value in BAD_NUMBERS:
            joined_rows.append(
                (
                    time,
                    zone,
                    city,
                    country,
                    rng.choice([None, math.nan, math.inf, -math.inf]),
                )
            )
        elif rng.random() < 0.8:
            joined_rows.append(
                (time, zone, city, country, round(float(value) + rng.random(), 3))
            )
    return joined_rows


def _make_update_rows(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    rows = []
    for update_id, (time, city, _) in enumerate(
        rng.choices(list(dict.fromkeys(readings))[:150], k=300)
    ):
        operation = rng.choice(["set", "set", "set", "delete", "delete", "SET", None])
        value = rng.choice([None, "n/a", *[f"{rng.uniform(260, 300):.5f}"] * 4])
        received_at = datetime(2017, 12, 30) + timedelta(days=rng.randrange(3))
        rows += [
            (
                update_id,
                received_at,
                operation,
                rng.choice([time] * 9 + EDGE_CASE_TIMES[:1]),
                city,
                value,
            )
        ] * rng.randint(1, 2)
    rng.shuffle(rows)
    return rows


def _make_csv_lines(rng: random.Random, tables: dict[str, list[tuple]]) -> list[tuple]:
    header = "datetime,city,value"
    time = EDGE_CASE_TIMES[0]
    malformed_lines = [
        header,
        header.title(),
        "",
        ",,",
        f"{time},A,",
        f"{time},A,,x",
        f"{time},,1",
        f"{time},A,1,x,,",
    ]
    malformed_lines += [
        f'"{time}","A, B","1"',
        f"{time};A;1",
        f" {time},A,1",
        f"{time},A, 1 ",
        f"{header},",
    ]
    rows = []
    for dataset, readings in {**tables, "wind m/s": tables["humidity"]}.items():
        lines = [
            ",".join(field or "" for field in row).replace("\n", " ")
            for row in readings[:200]
        ]
        for file_name, header_lines in (
            ("a 1:%", [header]),
            ("a 1:%.b", []),
            ("a 1[2]", [header.title()]),
        ):
            content = header_lines + rng.sample(lines + malformed_lines * 3, 120)
            rows += [
                (f"{dataset} {file_name}", 2 * index + 3, dataset, line)
                for index, line in enumerate(content)
            ]
    rng.shuffle(rows)
    return rows
