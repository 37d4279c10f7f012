"""Test field parsing against pure-Python references. The malformed inputs are synthetic."""

import itertools
import math
import random
import re
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skytally.functions.clock import epoch_hour, hour_start
from skytally.functions.parsing import (
    float_to_string,
    parse_finite_decimal,
    parse_utc,
    parse_utc_with_pattern,
)
from skytally.functions.pruning import (
    calendar_month_pruning_filter,
    month_pruning_filter,
)
from skytally.functions.weather import dew_point, season
from skytally.operators.cleaning import (
    clean_readings,
    filter_complete_rows,
    diagnose_readings,
)
from tests.odd_rows import (
    BAD_DATETIMES,
    BAD_NUMBERS,
    EDGE_CASE_NUMBERS,
    EDGE_CASE_TIMES,
)
from tests.support import assert_rows_equal, collect_sorted_rows, settings

RAW_SCHEMA = "datetime string, city string, value string"


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def reference_parse_timestamp(text):
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        return None
    try:
        return datetime(*map(int, re.split("[-: ]", text)))
    except ValueError:
        return None


def reference_parse_number(text):
    if text is None or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def mutated_strings(text, count):
    """Yield same-length variants of `text`, each with a few random character deletions and insertions."""
    rng = random.Random(text)
    for _ in range(count):
        characters = list(text)
        for _ in range(rng.randint(1, 3)):
            del characters[rng.randrange(len(characters))]
            index = rng.choice([0, len(characters), rng.randrange(len(characters))])
            characters.insert(index, rng.choice("001-:+. TZ\t"))
        yield "".join(characters)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_accepts_only_exact_datetime_format(spark, ansi):
    values = [
        *EDGE_CASE_TIMES,
        *BAD_DATETIMES,
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    values += {
        *mutated_strings("2016-01-01 01:01:01", 20000),
        *mutated_strings("0101-11-11 11:11:11", 20000),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = texts(spark, values).select("text", parse_utc(F.col("text")))
        assert dict(collect_sorted_rows(parsed_df)) == {
            text: reference_parse_timestamp(text) for text in values
        }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_accepts_only_finite_decimal_numbers(spark, ansi):
    values = [
        *BAD_NUMBERS,
        *EDGE_CASE_NUMBERS,
        "1" * 400,
        "1٢1",
        "1_0",
        "+0x1p1",
        "280\n",
    ]
    values += [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in itertools.product("01.-+e dx\t", repeat=length)
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = texts(spark, values).select(
            "text", parse_finite_decimal(F.col("text"))
        )
        assert dict(collect_sorted_rows(parsed_df)) == {
            text: reference_parse_number(text) for text in values
        }


def test_float_to_string_uses_shortest_representation(spark):
    rng = np.random.default_rng(1)
    floats = [
        *np.float32([280.1, 0, 2e-3, 3.3554448e7, 1e23]),
        *np.float32(10 ** rng.uniform(-8, 15, 3000)),
    ]
    floats_df = spark.createDataFrame(
        [(float(value),) for value in floats], "number float"
    )
    widened_df = floats_df.select(
        "number", float_to_string(F.col("number")).cast("double")
    )
    assert dict(collect_sorted_rows(widened_df)) == {
        float(value): float(str(value)) for value in floats
    }


@pytest.mark.parametrize(
    ("text", "pattern", "expected"),
    [
        ("13/03/2016 02:30", "dd/MM/yyyy HH:mm", datetime(2016, 3, 13, 2, 30)),
        (
            "2016-03-13T02:30:00Z",
            "yyyy-MM-dd'T'HH:mm:ss'Z'",
            datetime(2016, 3, 13, 2, 30),
        ),
        (
            "2016-12-31T21:30:00-0500",
            "yyyy-MM-dd'T'HH:mm:ssZ",
            datetime(2017, 1, 1, 2, 30),
        ),
        ("30/02/2016 02:30", "dd/MM/yyyy HH:mm", None),
    ],
)
def test_custom_patterns_parse_to_utc(spark, text, pattern, expected):
    assert_rows_equal(
        texts(spark, [text]).select(parse_utc_with_pattern(F.col("text"), pattern)),
        [(expected,)],
    )


def test_epoch_hour_ignores_session_timezone_and_rounds_down_before_1970(spark):
    hour_starts_df = texts(spark, EDGE_CASE_TIMES).select(
        hour_start(epoch_hour(parse_utc(F.col("text"))))
    )
    assert_rows_equal(
        hour_starts_df,
        [
            (reference_parse_timestamp(text).replace(minute=0, second=0),)
            for text in EDGE_CASE_TIMES
        ],
    )


@pytest.mark.parametrize(
    "months", [(3, 4, 5), (1,), (12,), (2, 11), tuple(range(1, 13))]
)
def test_pruning_keeps_rows_in_target_months_for_any_timezone(spark, months):
    days = [datetime(2015, 11, 1) + timedelta(days=offset) for offset in range(900)]
    times = [day + timedelta(seconds=second) for day in days for second in (0, 86399)]
    raw_df = texts(spark, map(str, times)).toDF("datetime")
    month_indices = [year * 12 + month - 1 for year in (2016, 2017) for month in months]

    def get_times_within_margin(margin_days, years):
        shifts = [
            timedelta(days=offset) for offset in range(-margin_days, margin_days + 1)
        ]
        shifted_times = {
            str(time): [time + shift for shift in shifts] for time in times
        }
        return {
            text
            for text, candidates in shifted_times.items()
            if any(ts.month in months and ts.year in years for ts in candidates)
        }

    for predicate, years in (
        (calendar_month_pruning_filter(months), range(2015, 2019)),
        (month_pruning_filter(month_indices), (2016, 2017)),
    ):
        assert (
            get_times_within_margin(1, years)
            <= {text for (text,) in collect_sorted_rows(raw_df.filter(predicate))}
            <= get_times_within_margin(4, years)
        )


def test_maps_months_to_seasons(spark):
    seasons_df = spark.range(1, 13).select("id", season(F.col("id").cast("int")))
    assert [season_id for _, season_id in collect_sorted_rows(seasons_df)] == [
        1,
        1,
        1,
        1,
        0,
        2,
        2,
        2,
        2,
        0,
        0,
        0,
    ]


def test_dew_point_at_100_and_50_percent_humidity(spark):
    df = spark.createDataFrame(
        [(293.15, 100.0), (293.15, 50.0)], "kelvin double, humidity double"
    )
    assert_rows_equal(
        df.select(dew_point(df.kelvin, df.humidity)),
        [(293.15,), (282.4,)],
        tolerance=0.01,
    )


def test_reports_first_validation_error_per_row(spark):
    rows = [
        ("bad", "", "bad"),
        ("bad", "A", "bad"),
        (EDGE_CASE_TIMES[0], "B", "bad"),
        (EDGE_CASE_TIMES[0], "C", "1"),
    ]
    errors_df = diagnose_readings(
        spark.createDataFrame(rows, RAW_SCHEMA), numeric=True
    ).select("city", "fault")
    assert_rows_equal(
        errors_df,
        [
            ("", "missing_field"),
            ("A", "bad_datetime"),
            ("B", "bad_number"),
            ("C", None),
        ],
    )


def test_malformed_row_raises_even_if_filtered_downstream(spark):
    raw_df = spark.createDataFrame(
        [(EDGE_CASE_TIMES[0], "A", "sky is clear"), ("bad", "B", "rain")], RAW_SCHEMA
    )
    with pytest.raises(PySparkException, match='malformed field in .*"city":"B"'):
        clean_readings(raw_df, numeric=False, on_error="fail").filter(
            "value = 'sky is clear'"
        ).count()


def test_rejects_unknown_error_policy(spark):
    with pytest.raises(ValueError, match="on_error"):
        filter_complete_rows(texts(spark, ["a"]), on_error="ignore")
