"""Model each city's annual temperature cycle as a single harmonic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.weather import year_angle
from skytally.plans.inputs import WeatherData

# Minimum covariance determinant for a fit, equivalent to about a week of consecutive days.
_MIN_SPREAD = 1e-9


def daily_means(readings: DataFrame) -> DataFrame:
    """Compute the ``mean`` value per ``city`` and UTC ``day``."""
    return readings.groupBy("city", F.to_date("utc_time").alias("day")).agg(
        F.avg("value").alias("mean")
    )


def fit_annual_harmonics(daily_df: DataFrame) -> DataFrame:
    """Fit ``level + cos_term * cos(w) + sin_term * sin(w)`` to each city's daily means by least squares.

    ``w`` is :func:`skytally.functions.weather.year_angle`. The fit needs only per-city means and covariances, so
    it takes one aggregation. ``months`` counts the distinct calendar months covered: with fewer than twelve, the
    fit describes the observed days but not the full year. If the days are too few or too close together to
    determine the harmonic, both terms are zero.
    """
    angle = year_angle(F.col("day"))
    moments = (
        daily_df.withColumns({"c": F.cos(angle), "s": F.sin(angle), "y": F.col("mean")})
        .groupBy("city")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.expr("bit_count(bit_or(shiftleft(1, month(day)))) AS months"),
            *[F.avg(name).alias(name) for name in "csy"],
            *[
                F.covar_pop(*pair).alias(pair)
                for pair in ("cc", "cs", "ss", "cy", "sy", "yy")
            ],
        )
    )
    coefficients = moments.withColumn("spread", F.expr("cc * ss - cs * cs")).selectExpr(
        "*",
        f"if(spread > {_MIN_SPREAD}, (cy * ss - sy * cs) / spread, 0) AS cos_term",
        f"if(spread > {_MIN_SPREAD}, (sy * cc - cy * cs) / spread, 0) AS sin_term",
    )
    return coefficients.selectExpr(
        "city",
        "days",
        "months",
        "y - cos_term * c - sin_term * s AS level",
        "hypot(cos_term, sin_term) AS amplitude",
        "cos_term",
        "sin_term",
        "sqrt(greatest(yy - cos_term * cy - sin_term * sy, 0)) AS rmse",
    )


def seasonal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual harmonic to each city with all twelve months, for a swing less sensitive to uneven reporting."""
    readings = WeatherData.from_tables(spark, data_dir).plausible_readings(
        "temperature"
    )
    return (
        fit_annual_harmonics(daily_means(readings)).filter("months = 12").drop("months")
    )
