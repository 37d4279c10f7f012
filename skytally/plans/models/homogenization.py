"""Detect sensor relocations as change points and adjust the readings that precede them.

A relocation appears as a persistent step in the difference between a city and peer cities with similar weather.
Real warm and cold spells also affect the peers, so they cancel out of the difference.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.weather import year_angle
from skytally.operators.cleaning import filter_complete_rows
from skytally.operators.skew import lookup_join
from skytally.plans.inputs import WeatherData
from skytally.plans.models.cycles import daily_means, fit_annual_harmonics
from skytally.sources.layouts import CITIES_DATASET
from skytally.workspace import checkpoint, materialize_to_parquet

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REGION_DAY_KEYS = ["country", "timezone", "day"]
_UNLISTED_PLACEHOLDER = ""
_CHANGE_POINT_SCHEMA = "struct<day: date, shift: double, score: double>"


def compute_peer_anomalies(daily_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Compute each city's daily ``anomaly`` from its annual harmonic and ``excess`` over its peers' mean anomaly.

    Peers are the other cities in the same country and time zone. Days without such peers fall back to the
    country, then to all other cities; unlisted cities always use the latter. ``excess`` is null only if there
    are no peers at all. A city with several entries uses the first in alphabetical order. Short series are
    included: detection fits the harmonic and steps jointly, so a step absorbed by this fit is still found.
    """
    daily_df = materialize_to_parquet(daily_df, "daily-means")
    city_regions = cities_df.groupBy("city").agg(
        F.min(F.struct("country", "timezone")).alias("home")
    )
    harmonics = fit_annual_harmonics(daily_df).join(
        city_regions.select("city", "home.*"), "city", "left"
    )
    with_harmonics = lookup_join(
        daily_df, checkpoint(harmonics.fillna(_UNLISTED_PLACEHOLDER)), ["city"]
    )
    anomaly = F.expr(
        "mean - level - cos_term * cos(angle) - sin_term * sin(angle) AS anomaly"
    )
    anomalies = with_harmonics.withColumn("angle", year_angle(F.col("day"))).select(
        "city", *_REGION_DAY_KEYS, "angle", anomaly
    )
    region_totals = anomalies.groupBy(*_REGION_DAY_KEYS).agg(
        F.sum("anomaly").alias("zone_sum"), F.count("*").alias("zone_size")
    )
    for scope, keys in {"country": ["day", "country"], "network": ["day"]}.items():
        scope_window = Window.partitionBy(*keys)
        total_cols = {
            f"{scope}_{stat}": F.sum(f"zone_{stat}").over(scope_window)
            for stat in ("sum", "size")
        }
        region_totals = region_totals.withColumns(total_cols)
    zone_mean, country_mean, network_mean = (
        F.expr(f"try_divide({scope}_sum - anomaly, {scope}_size - 1)")
        for scope in ("zone", "country", "network")
    )
    peer_mean = F.coalesce(
        F.when(
            F.col("country") != _UNLISTED_PLACEHOLDER,
            F.coalesce(zone_mean, country_mean),
        ),
        network_mean,
    )
    joined = lookup_join(anomalies, checkpoint(region_totals), _REGION_DAY_KEYS)
    return joined.select(
        "city",
        "day",
        "angle",
        "anomaly",
        (F.col("anomaly") - peer_mean).alias("excess"),
    )


def detect_change_points(
    anomalies: DataFrame,
    min_score: float = 5,
    min_shift: float = 0.5,
    min_days: int = 45,
) -> DataFrame:
    """Return each city's change points: the first ``day``, ``shift`` in kelvin, and ``score`` in standard errors.

    A city without change points gets one row with those columns null. A change point needs ``min_days`` days
    with a non-null ``excess`` on each side; ``examined`` indicates whether the city has enough of them. There
    is at most one row per city and day, so each city's series is small enough to collect into an array.
    """

    def detect_in_series(
        day: np.ndarray, angle: np.ndarray, anomaly: np.ndarray, excess: np.ndarray
    ) -> list[dict]:
        if len(day) < 2 * min_days:
            return []
        harmonic_terms = np.column_stack(
            [np.ones_like(angle), np.cos(angle), np.sin(angle)]
        )
        scores = _select_significant_steps(harmonic_terms, excess, min_score, min_days)
        design = np.column_stack(
            [harmonic_terms, *(np.arange(len(day)) >= start for start in scores)]
        )
        step_sizes = np.linalg.lstsq(
            design, np.column_stack([excess, anomaly]), rcond=None
        )[0][harmonic_terms.shape[1] :]
        # A peer's relocation also shifts the excess, so require the step to appear in the city's own anomaly.
        return [
            {"day": day[start], "shift": shift, "score": score}
            for (start, score), (shift, anomaly_shift) in zip(
                scores.items(), step_sizes
            )
            if abs(shift) >= min_shift and anomaly_shift / shift > 0.5
        ]

    @F.pandas_udf(f"array<{_CHANGE_POINT_SCHEMA}>")
    def change_points_udf(
        day: pd.Series, angle: pd.Series, anomaly: pd.Series, excess: pd.Series
    ) -> pd.Series:
        return pd.Series(
            list(map(detect_in_series, day, angle, anomaly, excess)), dtype=object
        )

    fields = ["day", "angle", "anomaly", "excess"]
    series = F.sort_array(
        F.collect_list(F.when(F.isnotnull("excess"), F.struct(*fields)))
    )
    city_series = anomalies.groupBy("city").agg(series.alias("series"))
    examined = (F.size("series") >= 2 * min_days).alias("examined")
    return city_series.select(
        "city",
        examined,
        F.inline_outer(change_points_udf(*[F.col("series")[name] for name in fields])),
    )


def _select_significant_steps(
    design: np.ndarray, values: np.ndarray, min_score: float, min_segment_length: int
) -> dict[int, float]:
    """Add significant steps to a linear model by forward selection and return their scores by start index.

    Suffix sums give the least-squares fit of a step at every index at once.
    """
    indices = np.arange(len(values))
    is_candidate = (indices >= min_segment_length) & (
        indices <= len(indices) - min_segment_length
    )
    scores = {}
    while is_candidate.any():
        basis = np.linalg.qr(design)[0]
        suffix_sums = np.cumsum(
            np.column_stack([values - basis @ (basis.T @ values), basis])[::-1], axis=0
        )[::-1]
        step_residual_ss = np.maximum(
            len(indices) - indices - (suffix_sums[:, 1:] ** 2).sum(axis=1), 1e-9
        )
        gains = np.where(is_candidate, suffix_sums[:, 0] ** 2 / step_residual_ss, -1)
        start = int(gains.argmax())
        design = np.column_stack([design, indices >= start])
        residuals = values - design @ np.linalg.lstsq(design, values, rcond=None)[0]
        score = float(np.sqrt(gains[start] / _long_run_variance(residuals)))
        if score < min_score:
            break
        scores[start] = score
        is_candidate &= np.abs(indices - start) >= min_segment_length
    return scores


def _long_run_variance(residuals: np.ndarray) -> float:
    """Return the variance inflated for lag-1 autocorrelation, since consecutive days are not independent."""
    sum_of_squares = max(residuals @ residuals, 1e-12)
    autocorrelation = np.clip(residuals[1:] @ residuals[:-1] / sum_of_squares, 0, 0.99)
    return (
        sum_of_squares / len(residuals) * (1 + autocorrelation) / (1 - autocorrelation)
    )


def adjust_for_change_points(
    readings: DataFrame, change_points: DataFrame
) -> DataFrame:
    """Compute and apply the ``adjustment`` that aligns each reading with its city's latest sensor site.

    ``next_move`` is the first change point after the reading. If there is none, it is null and the adjustment
    is zero. ``examined`` distinguishes cities without change points from those with too little data to test.
    """
    remaining_window = (
        Window.partitionBy("city")
        .orderBy("day")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    segments = change_points.withColumns(
        {"next_move": F.col("day"), "adjustment": F.sum("shift").over(remaining_window)}
    )
    city_segments = segments.groupBy("city", "examined").agg(
        F.collect_list(F.struct("next_move", "adjustment")).alias("sites")
    )
    segment = F.array_min(
        F.filter("sites", lambda x: x["next_move"] > F.to_date("utc_time"))
    )
    with_segment = lookup_join(
        readings, checkpoint(city_segments), ["city"], "left"
    ).withColumn("site", segment)
    adjustment = F.zeroifnull("site.adjustment").alias("adjustment")
    with_adjustment = with_segment.select(
        *readings.columns, "examined", "site.next_move", adjustment
    )
    return with_adjustment.withColumn("adjusted", F.col("value") + F.col("adjustment"))


def sensor_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's likely sensor relocations, their shifts, and whether it had enough data to test."""
    data = WeatherData.from_tables(spark, data_dir)
    daily_df = daily_means(data.plausible_readings("temperature"))
    return detect_change_points(
        compute_peer_anomalies(daily_df, filter_complete_rows(data.raw(CITIES_DATASET)))
    )


def homogenize_city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plausible temperature readings, adjusted to each city's current sensor site."""
    readings = WeatherData.from_tables(spark, data_dir).plausible_readings(
        "temperature"
    )
    return adjust_for_change_points(readings, sensor_moves(spark, data_dir))
