"""Refresh published monthly country statistics by recomputing the partitions affected by corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import year_and_month
from skytally.functions.pruning import month_pruning_filter
from skytally.operators.columns import union_by_name
from skytally.plans.inputs import WeatherData
from skytally.plans.questions.metrics import (
    COUNTRY_MONTH_KEYS,
    compute_monthly_stats_with_cities,
)
from skytally.plans.updates.corrections import (
    UPDATES_DATASET,
    apply_updates,
    split_updates,
)
from skytally.sources.filesystem import set_aside
from skytally.sources.tables import publish_table, overwrite_partitions
from skytally.workspace import checkpoint, resolve_output_folder

_MONTH_KEYS = ["year", "month"]


class CorrectedMetrics:
    """A table of monthly temperature statistics per country, partitioned by local year and month.

    ``refreshed`` flags the rows that were recomputed after the initial publish.
    """

    _SCHEMA = "year int, month int, country string, mean double, stdev double, min double, max double, refreshed boolean"

    def __init__(self, spark: SparkSession, path: str, data: WeatherData):
        self._spark = spark
        self._path = path
        self._data = data

    def publish(self, updates: DataFrame) -> None:
        """Write the full table with the given updates applied."""
        stats_df = self._stats(updates).withColumn("refreshed", F.lit(False))
        publish_table(stats_df.repartition(*_MONTH_KEYS), self._path, _MONTH_KEYS)

    def refresh(self, previous_updates: DataFrame, new_updates: DataFrame) -> None:
        """Recompute the country-months affected by ``new_updates``, and overwrite only their partitions."""
        enriched_df = self._data.cities.place(new_updates)
        affected_keys_df = checkpoint(
            enriched_df.select(*year_and_month("local_day"), "country").distinct()
        )
        affected_months_df = affected_keys_df.select(*_MONTH_KEYS).distinct()
        month_indexes = [
            row.year * 12 + row.month - 1 for row in affected_months_df.collect()
        ]
        if not month_indexes:
            return
        stats_df = self._stats(
            previous_updates.unionByName(new_updates),
            month_pruning_filter(month_indexes),
        )
        recomputed_df = stats_df.join(
            affected_keys_df, list(COUNTRY_MONTH_KEYS), "left_semi"
        ).withColumn("refreshed", F.lit(True))
        existing_df = self.read().filter(
            F.expr("year * 12 + month - 1").isin(month_indexes)
        )
        unchanged_df = existing_df.join(
            affected_keys_df, list(COUNTRY_MONTH_KEYS), "left_anti"
        )
        merged_df = checkpoint(
            union_by_name([unchanged_df, recomputed_df]).repartition(*_MONTH_KEYS)
        )
        overwrite_partitions(merged_df, self._path, _MONTH_KEYS)
        for year, month in affected_months_df.subtract(
            merged_df.select(*_MONTH_KEYS)
        ).collect():
            set_aside(
                self._spark, f"{self._path}/year={year}/month={month}", self._path
            )

    def read(self) -> DataFrame:
        """Return the published statistics."""
        df = self._spark.read.schema(self._SCHEMA).parquet(self._path)
        return df.select(*_MONTH_KEYS, *df.drop(*_MONTH_KEYS).columns)

    def _stats(
        self, updates: DataFrame, pruning_filter: Column | None = None
    ) -> DataFrame:
        corrected_df = apply_updates(
            self._data.readings("temperature", pruning_filter), updates
        ).filter("value IS NOT NULL")
        return compute_monthly_stats_with_cities(corrected_df, self._data.cities).drop(
            "samples"
        )


def refresh_corrected_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2018-01-01",
) -> DataFrame:
    """Publish the statistics using the updates received before ``cutoff``, then refresh them with the rest."""
    data = WeatherData.from_tables(spark, data_dir)
    updates, _ = split_updates(data.raw(UPDATES_DATASET))
    is_new = F.col("received_at") >= F.lit(cutoff).cast("timestamp_ntz")
    table = CorrectedMetrics(
        spark,
        resolve_output_folder(spark, output_dir, "corrected") + "country_metrics",
        data,
    )
    table.publish(updates.filter(~is_new))
    table.refresh(updates.filter(~is_new), updates.filter(is_new))
    return table.read()
