"""Query for the cities that had a clear spring in each year."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.pruning import calendar_month_pruning_filter
from skytally.functions.weather import CLEAR_SKY
from skytally.operators.thresholds import count_per_group, groups_with_all_members
from skytally.plans.inputs import WeatherData, export_and_load
from skytally.sources.json_lines import publish_json_lines
from skytally.sources.layouts import DESCRIPTIONS_DATASET, PREJOINED_PREFIX
from skytally.workspace import resolve_output_folder

CLEAR_CITIES_DATASET = "clear_cities"


@dataclass(frozen=True)
class ClearSkyRule:
    """Criteria for classifying a season as clear.

    A local day is clear if at least ``min_samples`` samples exactly match ``condition``. Duplicates are
    counted and other descriptions are ignored. Each of ``months`` needs at least ``min_days`` clear days,
    which need not be consecutive.
    """

    condition: str = CLEAR_SKY
    months: tuple[int, ...] = (3, 4, 5)
    min_samples: int = 20
    min_days: int = 15

    def needed_rows(self) -> Column:
        """Return a pruning filter for raw rows that may fall in the rule's months."""
        return calendar_month_pruning_filter(self.months)


CLEAR_SPRING_RULE = ClearSkyRule()


def clear_samples(
    descriptions: DataFrame, rule: ClearSkyRule = CLEAR_SPRING_RULE
) -> DataFrame:
    """Filter to samples that match the rule's condition and months."""
    return descriptions.filter(
        (F.col("value") == rule.condition) & F.month("local_day").isin(*rule.months)
    )


def daily_clear_samples(
    descriptions: DataFrame, rule: ClearSkyRule = CLEAR_SPRING_RULE, at_least: int = 1
) -> DataFrame:
    """Count ``clear_samples`` per ``city`` and local ``day``, dropping counts below ``at_least``."""
    keys = ["city", F.col("local_day").alias("day")]
    return count_per_group(
        clear_samples(descriptions, rule), keys, "clear_samples", at_least
    )


def clear_days(
    descriptions: DataFrame, rule: ClearSkyRule = CLEAR_SPRING_RULE
) -> DataFrame:
    """Return the rows of :func:`daily_clear_samples` that meet the rule's ``min_samples`` threshold."""
    return daily_clear_samples(descriptions, rule, rule.min_samples)


def find_clear_seasons(
    clear_days_df: DataFrame, rule: ClearSkyRule = CLEAR_SPRING_RULE
) -> DataFrame:
    """Return each ``year`` and ``city`` with at least ``min_days`` clear days in every month of the rule."""
    keys = [F.year("day").alias("year"), "city"]
    return groups_with_all_members(
        clear_days_df, keys, F.month("day"), rule.months, rule.min_days
    )


def find_clear_cities(
    descriptions: DataFrame, rule: ClearSkyRule = CLEAR_SPRING_RULE
) -> DataFrame:
    """Return each ``year`` and ``city`` with a clear season, computed from description samples."""
    return find_clear_seasons(clear_days(descriptions, rule), rule)


def clear_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish, per year, the cities with at least 15 clear days in each of March, April and May."""
    return _publish_clear_cities(
        WeatherData.from_tables(spark, data_dir), DESCRIPTIONS_DATASET, output_dir
    )


def clear_cities_prejoined(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the :func:`clear_cities` query on an Avro export of descriptions prejoined with their time zone."""
    dataset_name = PREJOINED_PREFIX + DESCRIPTIONS_DATASET
    return _publish_clear_cities(
        export_and_load(spark, data_dir, [dataset_name], "avro"),
        dataset_name,
        output_dir,
    )


def _publish_clear_cities(
    data: WeatherData, dataset_name: str, output_dir: str | None
) -> DataFrame:
    cities = data.samples(
        dataset_name, CLEAR_SPRING_RULE.needed_rows(), per_city=find_clear_cities
    )
    return publish_json_lines(
        cities,
        resolve_output_folder(cities.sparkSession, output_dir, "answers")
        + CLEAR_CITIES_DATASET,
    )
