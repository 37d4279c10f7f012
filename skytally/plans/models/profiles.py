"""Compare cities by climate profile: the mean temperature of each of the twelve calendar months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.clustering import ClusteringResult, refine_clusters
from skytally.operators.neighbours import nearest_neighbours
from skytally.operators.ranking import rank_within_group
from skytally.plans.inputs import WeatherData
from skytally.sources.json_lines import write_json_lines
from skytally.workspace import checkpoint, resolve_output_folder

_MONTHS_PER_YEAR = 12


def build_monthly_profiles(readings: DataFrame) -> DataFrame:
    """Return the twelve monthly means as ``point`` for each ``city`` with readings in every UTC calendar month."""
    monthly_means_sql = ", ".join(
        f"avg(value) FILTER (WHERE month = {month})"
        for month in range(1, _MONTHS_PER_YEAR + 1)
    )
    by_city = readings.withColumn("month", F.month("utc_time")).groupBy("city")
    return by_city.agg(F.expr(f"array({monthly_means_sql}) AS point")).filter(
        F.forall("point", F.isnotnull)
    )


def cluster_climate_profiles(profiles: DataFrame, k: int = 6) -> ClusteringResult:
    """Cluster the profiles by refining ``k`` equal-count buckets of ``annual_mean``, never worsening the initial fit."""
    annual_mean = (
        F.aggregate("point", F.lit(0.0), lambda acc, x: acc + x) / _MONTHS_PER_YEAR
    )
    cities = checkpoint(
        profiles.withColumns({"annual_mean": annual_mean, "everywhere": F.lit(True)})
    )
    ranked = rank_within_group(
        cities, ["everywhere"], [F.col("annual_mean"), F.col("city")]
    )
    # As with ntile, the first `remainder` buckets each get one extra city.
    base_size = F.floor(F.col("group_size") / k)
    remainder = F.col("group_size") % k
    index = F.col("position") - 1
    bucket = F.when(
        index < remainder * (base_size + 1), index / (base_size + 1)
    ).otherwise((index - remainder) / base_size)
    initial_clusters = ranked.select(
        "city", "point", "annual_mean", F.floor(bucket).cast("int").alias("cluster")
    )
    # Ranking leaves small inputs in a single partition; repartition so that the iterations use all cores.
    return refine_clusters(
        checkpoint(initial_clusters.repartition("city")), _MONTHS_PER_YEAR, k
    )


def similar_climate_cities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each city's ``k`` nearest neighbours by annual temperature cycle, regardless of location."""
    readings = WeatherData.from_tables(spark, data_dir).plausible_readings(
        "temperature"
    )
    return nearest_neighbours(build_monthly_profiles(readings), "city", k)


def climate_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the cities into six climate types and write the centroids to ``climate_centres``."""
    readings = WeatherData.from_tables(spark, data_dir).plausible_readings(
        "temperature"
    )
    clusters = cluster_climate_profiles(build_monthly_profiles(readings))
    write_json_lines(
        clusters.centres,
        resolve_output_folder(spark, output_dir, "models") + "climate_centres",
    )
    return clusters.members.select("city", "cluster", "distance", "annual_mean")
