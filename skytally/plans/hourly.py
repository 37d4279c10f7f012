"""Aggregate readings to one row per city and UTC hour.

Most cities report at most hourly, so readings are shuffled by city and week without pre-aggregation, then aggregated.
After that, each city's row count is bounded by the time range, regardless of its number of sensors. ``hour`` is the
value returned by :func:`skytally.functions.clock.epoch_hour`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import epoch_hour
from skytally.operators.columns import union_by_name
from skytally.operators.partitioning import spread
from skytally.operators.statistics import group_mode

# The hour comes first because sorting is fastest when the leading column is numeric.
CITY_HOUR_KEY = ["hour", "city"]
CITY_HOUR_WEEK_KEY = [*CITY_HOUR_KEY, "week"]

_HOURS_PER_WEEK = 7 * 24


def with_hour(readings: DataFrame) -> DataFrame:
    """Select the ``city``, epoch ``hour`` and ``value`` of each reading."""
    return readings.select("city", epoch_hour(F.col("utc_time")).alias("hour"), "value")


def repartition_by_city_week(df: DataFrame) -> DataFrame:
    """Add ``week`` and repartition by city and week, so grouping by :data:`CITY_HOUR_WEEK_KEY` needs no extra shuffle."""
    return spread(
        df.withColumn("week", F.floor(F.col("hour") / _HOURS_PER_WEEK)), "city", "week"
    )


def hourly_means(
    series: Mapping[str, DataFrame], descriptions: DataFrame | None = None
) -> DataFrame:
    """Compute the hourly mean of each named series as a separate column, plus the total count of ``readings``.

    A mean is null if its series has no reading in that hour. All series are unioned into one shuffle, with no joins.
    Optional ``descriptions`` share that shuffle, count as readings, and add a ``description`` column as in
    :func:`hourly_conditions`.
    """
    series_dfs = [
        with_hour(readings).withColumnRenamed("value", name)
        for name, readings in series.items()
    ]
    agg_exprs = [F.avg(name).alias(name) for name in series]
    if descriptions is None:
        df = repartition_by_city_week(union_by_name(series_dfs))
    else:
        df = repartition_by_city_week(
            union_by_name(
                [
                    *series_dfs,
                    with_hour(descriptions).withColumnRenamed("value", "description"),
                ]
            )
        )
        # The aggregation below reuses this window's sort order, so each task sorts once and buffers nothing else.
        df = df.withColumn(
            "rarity",
            -F.count("*").over(Window.partitionBy(*CITY_HOUR_WEEK_KEY, "description")),
        )
        most_frequent = F.min(
            F.when(F.isnotnull("description"), F.struct("rarity", "description"))
        )
        agg_exprs.append(most_frequent["description"].alias("description"))
    return (
        df.groupBy(*CITY_HOUR_WEEK_KEY)
        .agg(*agg_exprs, F.count("*").alias("readings"))
        .drop("week")
    )


def hourly_conditions(descriptions: DataFrame) -> DataFrame:
    """Return the most frequent ``description`` per city and hour (the smallest on a tie) and its ``reports`` count."""
    modes = group_mode(
        repartition_by_city_week(with_hour(descriptions)), CITY_HOUR_WEEK_KEY
    )
    return modes.selectExpr(*CITY_HOUR_KEY, "value AS description", "rows AS reports")
