"""Query that ranks cities by seasonal swing in midday temperature and compares ranks across two years."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.pruning import (
    calendar_month_pruning_filter,
    month_pruning_filter,
)
from skytally.functions.weather import SEASONS, season
from skytally.operators.columns import nest, union_by_name, unnest
from skytally.operators.ranking import top_k_per_group
from skytally.operators.skew import lookup_join
from skytally.operators.statistics import group_mean, group_range
from skytally.plans.inputs import WeatherData
from skytally.sources.json_lines import publish_json_lines
from skytally.sources.layouts import PREJOINED_PREFIX
from skytally.workspace import checkpoint, resolve_output_folder

SWING_DATASET = "max_diff_countries"
CITY_SEASON_KEYS = ("country", "city", "year", "season")
RANK_STRUCT_FIELDS = {
    "newRank": {"position": "new_position", "value": "new_value"},
    "oldRank": {"position": "old_position", "value": "old_value"},
}


@dataclass(frozen=True)
class SwingRule:
    """Swing ranking parameters: the local ``hours`` (inclusive), ``seasons`` and two years to compare."""

    hours: tuple[int, int] = (12, 15)
    seasons: tuple[tuple[int, ...], ...] = SEASONS
    old_year: int = 2016
    new_year: int = 2017
    top: int = 3

    def in_hours(self) -> Column:
        """Return a predicate for samples whose local hour is within the rule's hours."""
        return F.col("local_hour").between(*self.hours)

    def needed_rows(self, all_years: bool = False) -> Column:
        """Return a pruning filter for the rule's seasons, limited to its two years unless ``all_years`` is set."""
        if all_years:
            return calendar_month_pruning_filter(
                [month for months in self.seasons for month in months]
            )
        return self.rows_of_years(self.old_year, self.new_year)

    def rows_of_years(self, *years: int) -> Column:
        """Return a pruning filter for raw rows that may fall in the rule's seasons in the given years."""
        return month_pruning_filter(
            [
                year * 12 + month - 1
                for year in years
                for months in self.seasons
                for month in months
            ]
        )


MIDDAY_SWING_RULE = SwingRule()


def swing_rank_order() -> list[Column]:
    """Return the ranking sort order: descending swing, with city name as a deterministic tie-breaker."""
    return [F.desc("swing"), F.asc("city")]


def midday_samples(
    samples: DataFrame, rule: SwingRule = MIDDAY_SWING_RULE
) -> DataFrame:
    """Filter samples to the rule's hours and seasons, and add their local ``year`` and ``season``."""
    with_season = samples.filter(rule.in_hours()).withColumns(
        {
            "year": F.year("local_day"),
            "season": season(F.month("local_day"), rule.seasons),
        }
    )
    return with_season.filter("season > 0")


def season_means(samples: DataFrame, rule: SwingRule = MIDDAY_SWING_RULE) -> DataFrame:
    """Compute the count, sum and mean of midday samples per country, city, year and season."""
    return group_mean(midday_samples(samples, rule), CITY_SEASON_KEYS)


def compute_yearly_swings(means: DataFrame) -> DataFrame:
    """Compute ``swing`` per city and year: the maximum minus minimum seasonal mean, or 0 with only one season."""
    keys = ["country", "city", "year"]
    return group_range(means, keys, "mean").select(
        *keys, F.col("spread").alias("swing")
    )


def filter_swings_by_year(swings: DataFrame, year: int) -> DataFrame:
    """Return the ``country``, ``city`` and ``swing`` rows for the given year."""
    return swings.filter(F.col("year") == year).drop("year")


def select_top_cities(
    swings: DataFrame, rule: SwingRule = MIDDAY_SWING_RULE
) -> DataFrame:
    """Return each country's top cities in ``new_year``, with their ``position``."""
    return top_k_per_group(
        filter_swings_by_year(swings, rule.new_year),
        ["country"],
        swing_rank_order(),
        rule.top,
    )


def rank_top_cities(
    swings: DataFrame, rule: SwingRule = MIDDAY_SWING_RULE
) -> DataFrame:
    """Return each country's top cities in ``new_year``, with their ``old_year`` rank.

    ``old_position`` is one plus the number of higher-ranked cities, which avoids a full sort per country.
    It is only meaningful where ``old_value`` is not null.
    """
    swings = checkpoint(swings)
    old_swings = filter_swings_by_year(swings, rule.old_year)
    top_cities = (
        select_top_cities(swings, rule)
        .selectExpr(
            "country",
            "city",
            "position AS new_position",
            "swing AS new_value",
            "1 AS old_position",
        )
        .join(
            old_swings.withColumnRenamed("swing", "old_value"),
            ["country", "city"],
            "left",
        )
    )
    return increment_old_positions(
        checkpoint(top_cities), old_swings.withColumn("weight", F.lit(1))
    )


def increment_old_positions(top_cities: DataFrame, old_swings: DataFrame) -> DataFrame:
    """Increment each city's ``old_position`` by the total ``weight`` of higher-ranked old swings in its country.

    ``top_cities`` should already be materialized.
    """
    renamed = old_swings.selectExpr(
        "country", "city AS rival", "swing AS rival_value", "weight"
    )
    is_outranked = F.expr(
        "rival_value > old_value OR (rival_value = old_value AND rival < city)"
    )
    increments = (
        lookup_join(renamed, top_cities, ["country"])
        .filter(is_outranked)
        .withColumn("old_position", F.col("weight"))
    )
    by_city = union_by_name([top_cities, increments]).groupBy(
        *top_cities.drop("old_position").columns
    )
    return by_city.agg(F.sum("old_position").cast("int").alias("old_position")).select(
        top_cities.columns
    )


def compare_ranks(means: DataFrame, rule: SwingRule = MIDDAY_SWING_RULE) -> DataFrame:
    """Compute swings from seasonal means and rank them with :func:`rank_top_cities`.

    Top cities with no ``old_year`` swing are dropped without re-ranking the remaining cities.
    """
    swings = compute_yearly_swings(
        means.filter(F.col("year").isin(rule.old_year, rule.new_year))
    )
    return rank_top_cities(swings, rule).filter("old_value IS NOT NULL")


def seasonal_swing_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each country's three cities with the largest midday swing of 2017, with their 2016 rank."""
    return _publish_swing_ranking(
        WeatherData.from_tables(spark, data_dir), "temperature", output_dir
    )


def seasonal_swing_ranking_prejoined(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the :func:`seasonal_swing_ranking` query on readings prejoined with time zone and country."""
    return _publish_swing_ranking(
        WeatherData.from_tables(spark, data_dir),
        PREJOINED_PREFIX + "temperature",
        output_dir,
    )


def _publish_swing_ranking(
    data: WeatherData, dataset_name: str, output_dir: str | None
) -> DataFrame:
    means = data.samples(
        dataset_name, MIDDAY_SWING_RULE.needed_rows(), per_city=season_means
    )
    path = (
        resolve_output_folder(means.sparkSession, output_dir, "answers") + SWING_DATASET
    )
    records = nest(compare_ranks(means), RANK_STRUCT_FIELDS)
    return unnest(publish_json_lines(records, path), RANK_STRUCT_FIELDS)
