"""Confidence estimates for the swing ranking, from bootstrap resampling of each city's days."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.ranking import top_k_per_group
from skytally.operators.statistics import group_mean
from skytally.plans.inputs import WeatherData
from skytally.plans.questions.swing import (
    MIDDAY_SWING_RULE,
    SwingRule,
    swing_rank_order,
    midday_samples,
)
from skytally.workspace import materialize_to_parquet

_CITY_KEYS = ["country", "city"]

# Round so that swings differing only by floating-point summation order tie.
_DECIMALS = 10


def season_days(samples: DataFrame, rule: SwingRule = MIDDAY_SWING_RULE) -> DataFrame:
    """Compute the daily count and sum of each city's midday samples for the seasons of the ranked year."""
    midday = midday_samples(samples, rule).where(F.col("year") == rule.new_year)
    return group_mean(midday, [*_CITY_KEYS, "season", "local_day"])


def bootstrap_swing_intervals(
    daily_stats: DataFrame,
    top_k: int,
    replicates: int = 1000,
    tail: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Compute each city's ``swing``, its confidence interval (``low`` to ``high``) and its ``top_share``.

    ``top_share`` is the fraction of replicates in which the city ranks in its country's ``top_k``. Each replicate
    resamples the city's days with replacement, keeping the number of days per season. Whole days are resampled
    because samples from the same day are correlated. Sampling is seeded from ``seed`` and the city key, so results
    are deterministic. Each task emits only its local top cities per country and replicate.
    """

    def bootstrap_city_swings(
        city_seed: int, seasons: np.ndarray, samples: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        rng = np.random.default_rng(int(city_seed) % 2**64)
        means = []
        for season in np.unique(seasons):
            season_indices = np.flatnonzero(seasons == season)
            sampled_indices = np.vstack(
                [
                    season_indices,
                    rng.choice(season_indices, (replicates, len(season_indices))),
                ]
            )
            means.append(
                totals[sampled_indices].sum(axis=1)
                / samples[sampled_indices].sum(axis=1)
            )
        return np.ptp(means, axis=0).round(_DECIMALS)

    @F.pandas_udf("array<double>")
    def observed_and_resampled_swings(
        seeds: pd.Series, seasons: pd.Series, samples: pd.Series, totals: pd.Series
    ) -> pd.Series:
        return pd.Series(
            list(map(bootstrap_city_swings, seeds, seasons, samples, totals)),
            dtype=object,
        )

    daily_series = F.sort_array(
        F.collect_list(F.struct("local_day", "season", "samples", "total"))
    ).alias("days")
    swings = observed_and_resampled_swings(
        F.xxhash64(F.lit(seed), *_CITY_KEYS),
        "days.season",
        "days.samples",
        "days.total",
    )
    city_swings = materialize_to_parquet(
        daily_stats.groupBy(*_CITY_KEYS)
        .agg(daily_series)
        .select(*_CITY_KEYS, swings.alias("swings")),
        "replicates",
    )
    resampled_swings = F.slice("swings", 2, replicates)

    replicate_rows = city_swings.select(
        *_CITY_KEYS, F.posexplode(resampled_swings).alias("replicate", "swing")
    )
    top_k_counts = (
        top_k_per_group(
            replicate_rows, ["country", "replicate"], swing_rank_order(), top_k
        )
        .groupBy(*_CITY_KEYS)
        .count()
    )
    tail_count = max(round(tail * replicates), 1)
    intervals = city_swings.select(
        *_CITY_KEYS,
        F.col("swings")[0].alias("swing"),
        F.element_at(F.sort_array(resampled_swings), tail_count).alias("low"),
        F.element_at(F.sort_array(resampled_swings), replicates - tail_count).alias(
            "high"
        ),
    )
    top_share = (F.zeroifnull("count") / replicates).alias("top_share")
    return intervals.join(top_k_counts, _CITY_KEYS, "left").select(
        *intervals.columns, top_share
    )


def swing_ranking_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's probability of ranking in its country's 2017 top three, and a 90% interval for its swing."""
    prefilter = MIDDAY_SWING_RULE.rows_of_years(MIDDAY_SWING_RULE.new_year)
    daily_stats = WeatherData.from_tables(spark, data_dir).samples(
        "temperature", prefilter, per_city=season_days
    )
    return bootstrap_swing_intervals(daily_stats, MIDDAY_SWING_RULE.top)
