"""Mergeable sketches per country. Each task shuffles one small sketch per group, regardless of group size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import epoch_hour, year_and_month
from skytally.operators.columns import union_by_name
from skytally.plans.inputs import WeatherData
from skytally.session import default_settings
from skytally.sources.layouts import DESCRIPTIONS_DATASET, READING_DATASETS
from skytally.sources.tables import publish_table
from skytally.workspace import checkpoint, resolve_output_folder

WHOLE_YEAR = 0

# By default, a task falls back from hash to sort-based aggregation once it holds more than 128 sketches.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}

# Gives KLL quantile sketches of about 20 KB, with a rank error of about 0.35% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 800

# Gives HyperLogLog distinct-count sketches of at most 16 KB, with a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14


def build_quantile_sketches(samples: DataFrame) -> DataFrame:
    """Build a KLL quantile ``sketch`` of the values per measure, country and local month."""
    by_month = samples.groupBy("measure", "country", *year_and_month("local_day"))
    return by_month.agg(
        F.kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch")
    )


def estimate_percentiles(
    sketches: DataFrame, percentiles: tuple[int, ...] = (5, 50, 95)
) -> DataFrame:
    """Merge monthly sketches into counts and estimated percentiles per month and per year (as month 0)."""
    merged = (
        _expand_for_yearly_rollup(sketches)
        .groupBy("measure", "country", "year", "month")
        .agg(F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    estimates = {
        f"p{pct:02d}": F.kll_sketch_get_quantile_double("sketch", F.lit(pct / 100))
        for pct in percentiles
    }
    return merged.withColumns(
        {"samples": F.kll_sketch_get_n_double("sketch"), **estimates}
    ).drop("sketch")


def build_city_hour_sketches(samples: DataFrame) -> DataFrame:
    """Count ``samples`` and build an HLL ``sketch`` of distinct (city, UTC hour) pairs per country and local month."""
    city_hour_hash = F.xxhash64("city", epoch_hour(F.col("utc_time")))
    sketch = F.hll_sketch_agg("city_hour", _DISTINCT_SKETCH_BITS)
    by_month = samples.withColumn("city_hour", city_hour_hash).groupBy(
        "country", *year_and_month("local_day")
    )
    return by_month.agg(F.count("*").alias("samples"), sketch.alias("sketch"))


def estimate_city_hours(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into sample counts and estimated distinct ``city_hours`` per month and year (as month 0)."""
    by_period = _expand_for_yearly_rollup(sketches).groupBy("country", "year", "month")
    city_hours = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return by_period.agg(
        F.sum("samples").alias("samples"), city_hours.alias("city_hours")
    )


def _expand_for_yearly_rollup(sketches: DataFrame) -> DataFrame:
    return sketches.withColumn("month", F.explode(F.array("month", F.lit(WHOLE_YEAR))))


def find_frequent_descriptions(
    descriptions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find the frequent descriptions (heavy hitters) per country.

    The result includes every description with at least ``min_share`` of the country's samples, and none
    with less than half that share. A frequent-items sketch with M counters has a count error below
    3.5 / M of all samples. M is chosen to keep the error under a quarter of ``min_share``, and estimates
    are filtered at three quarters of ``min_share``.
    """
    num_counters = int(16 / min_share)
    num_candidates = int(2 / min_share) + 1
    top_per_country = descriptions.groupBy("country").agg(
        F.count("*").alias("country_samples"),
        F.call_function(
            "approx_top_k", F.col("value"), F.lit(num_candidates), F.lit(num_counters)
        ).alias("top"),
    )
    estimates = top_per_country.select(
        "country", F.inline("top").alias("description", "estimate"), "country_samples"
    )
    return estimates.filter(
        F.col("estimate") >= 0.75 * min_share * F.col("country_samples")
    )


def approx_country_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and yearly percentiles of every measure per country."""
    with default_settings(spark, _SKETCH_AGGREGATION_CONF):
        sketches = checkpoint(
            build_quantile_sketches(
                WeatherData.from_tables(spark, data_dir).measure_samples()
            )
        )
    return estimate_percentiles(sketches)


def approx_covered_city_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly sketches of the city-hours with data per country, and estimate distinct counts from them."""
    data = WeatherData.from_tables(spark, data_dir)
    readings = union_by_name(
        data.readings(name).drop("value") for name in READING_DATASETS
    )
    samples = data.cities_for(*READING_DATASETS).place(readings)
    path = resolve_output_folder(spark, output_dir, "sketches") + "city_hours"
    with default_settings(spark, _SKETCH_AGGREGATION_CONF):
        sketches = publish_table(build_city_hour_sketches(samples), path)
    return estimate_city_hours(sketches)


def approx_frequent_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's frequent descriptions in long-tailed free text, using bounded memory."""
    data = WeatherData.from_tables(spark, data_dir)
    return find_frequent_descriptions(
        data.cities_for(DESCRIPTIONS_DATASET).with_country(
            data.readings(DESCRIPTIONS_DATASET)
        )
    )
