from datetime import datetime

from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_DAY, from_epoch_second
from skytally.operators.local_time import java_zone, with_local_time, zone_names
from skytally.plans.inputs import CityTable
from tests.support import assert_rows_equal

CASES = [
    ("2012-10-01 13:00:00", "America/New_York", "2012-10-01 09:00:00"),
    ("2016-03-13 06:59:59", "America/New_York", "2016-03-13 01:59:59"),
    ("2016-03-13 07:00:00", "America/New_York", "2016-03-13 03:00:00"),
    ("2016-11-06 05:30:00", "America/New_York", "2016-11-06 01:30:00"),
    ("2016-11-06 06:30:00", "America/New_York", "2016-11-06 01:30:00"),
    ("1969-07-21 02:56:00", "America/Chicago", "1969-07-20 21:56:00"),
    ("2050-07-01 00:00:00", "Europe/Rome", "2050-07-01 02:00:00"),
    ("2017-01-01 03:00:00", "PST", "2016-12-31 19:00:00"),
    ("2016-02-29 23:00:00", "Asia/Jerusalem", "2016-03-01 01:00:00"),
    ("2016-06-01 06:30:00", "Asia/Kolkata", "2016-06-01 12:00:00"),
    ("2016-06-01 12:00:00", "GMT+2", "2016-06-01 14:00:00"),
    ("2016-06-01 12:00:00", "GMT-03:30", "2016-06-01 08:30:00"),
    ("2016-06-01 12:00:00", "GMT+20", "2016-06-02 08:00:00"),
    ("2016-06-01 12:00:00", "Etc/GMT+2", "2016-06-01 10:00:00"),
    ("2016-06-01 12:00:00", "ROC", "2016-06-01 20:00:00"),
    ("1990-06-01 12:00:00", "ROC", "1990-06-01 20:00:00"),
    ("2016-06-01 12:00:00", "SystemV/EST5", "2016-06-01 12:00:00"),
    *[
        ("2016-03-13 02:30:00", unknown_zone, "2016-03-13 02:30:00")
        for unknown_zone in (
            "Nope/Zone",
            "+02:00",
            "UTC+2",
            "europe/rome",
            "gmt+2",
            "GMT+24",
            "GMT+2\n",
            " PST",
        )
    ],
]
TIMES = [
    (datetime.fromisoformat(utc), zone, datetime.fromisoformat(local))
    for utc, zone, local in CASES
]
EXPECTED = [(utc, zone, local, local.date(), local.hour) for utc, zone, local in TIMES]
COLUMNS = ["utc_time", "city", "local_time", "local_day", "local_hour"]


def make_timezone_readings(spark):
    return spark.createDataFrame(
        [(utc, zone) for utc, zone, _ in TIMES], "utc_time timestamp_ntz, city string"
    )


def test_converts_to_local_time_using_timezone_column(spark):
    readings_df = make_timezone_readings(spark).withColumn("timezone", F.col("city"))
    assert_rows_equal(with_local_time(readings_df).select(COLUMNS), EXPECTED)


def test_converts_to_local_time_using_city_table_lookup(spark):
    city_rows = sorted({(zone, "X", zone) for _, zone, _ in TIMES})
    cities = CityTable(
        spark.createDataFrame(city_rows, "city string, country string, timezone string")
    )
    assert_rows_equal(
        cities.place(make_timezone_readings(spark)).select(COLUMNS), EXPECTED
    )


def test_precomputed_offsets_match_direct_conversion_in_every_timezone(spark):
    """Sample at intervals under half a lookup period to catch an offset that changes and reverts within one period."""
    epoch_seconds_df = spark.range(
        29 * 365 * SECONDS_PER_DAY,
        67 * 365 * SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY + 3601,
    )
    readings_df = epoch_seconds_df.select(
        from_epoch_second(F.col("id")).alias("utc_time"),
        F.explode(F.split(F.lit(" ".join(zone_names(spark))), " ")).alias("timezone"),
    ).withColumn("direct", F.convert_timezone(F.lit("UTC"), java_zone(), "utc_time"))
    assert with_local_time(readings_df).filter("NOT local_time <=> direct").count() == 0
