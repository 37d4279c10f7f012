"""Monthly statistics per country, updated incrementally with each delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.cleaning import clean_readings
from skytally.operators.statistics import merge_stats
from skytally.plans.inputs import CityTable, WeatherData
from skytally.plans.questions.metrics import (
    COUNTRY_MONTH_KEYS,
    compute_monthly_stats_with_cities,
)
from skytally.sources.tables import BatchTable, publish_table
from skytally.workspace import new_temp_path, resolve_output_folder

# UTC day-of-month range of each delivery, in arrival order.
_DELIVERY_DAYS = {"early": ("01", "10"), "late": ("21", "31"), "middle": ("11", "20")}


class IncrementalMetrics:
    """Stored statistics per country and month, with a log of the processed deliveries.

    Both are written under the same batch id, the log first. The log takes effect only once the statistics
    for that batch are committed, so a failure cannot leave a delivery merged but not logged, or vice versa.
    Only the latest committed batch is ever read.
    """

    _SCHEMA = (
        "year int, month int, country string, samples bigint, mean double, stdev double, min double, max double, "
        "deliveries int"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, self._SCHEMA)
        self._absorbed = BatchTable(spark, f"{path}/_deliveries", "name string")

    def absorb(
        self, delivery_name: str, readings: DataFrame, cities: CityTable
    ) -> None:
        """Merge a delivery's readings into the statistics, unless that delivery name was already processed."""
        batch_id = max(self._table.batches(), default=-1) + 1
        processed_df = self._absorbed.latest(before=batch_id)
        if not processed_df.filter(F.col("name") == delivery_name).isEmpty():
            return
        self._absorbed.write(
            batch_id,
            processed_df.union(
                readings.sparkSession.range(1).select(F.lit(delivery_name))
            ).coalesce(1),
        )
        new_stats_df = compute_monthly_stats_with_cities(readings, cities).withColumn(
            "deliveries", F.lit(1)
        )
        delivery_count = F.sum("deliveries").cast("int").alias("deliveries")
        self._table.write(
            batch_id,
            merge_stats(
                self.read().unionByName(new_stats_df),
                COUNTRY_MONTH_KEYS,
                delivery_count,
            ),
        )

    def read(self) -> DataFrame:
        """Return the current statistics, with the number of ``deliveries`` that contributed to each row."""
        return self._table.latest()


def incremental_country_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the temperatures into three deliveries by day of month, and merge each into the stored statistics."""
    data = WeatherData.from_tables(spark, data_dir)
    day_of_month = F.substring("datetime", 9, 2)
    delivery_col = F.coalesce(
        *[
            F.when(day_of_month.between(*day_range), name)
            for name, day_range in _DELIVERY_DAYS.items()
        ]
    )
    labelled_df = data.raw("temperature").withColumn("delivery", delivery_col)
    deliveries_df = publish_table(
        labelled_df, new_temp_path(spark, "deliveries"), ["delivery"]
    )
    metrics = IncrementalMetrics(
        spark,
        resolve_output_folder(spark, output_dir, "incremental") + "country_metrics",
    )
    for name in _DELIVERY_DAYS:
        raw_df = deliveries_df.filter(F.col("delivery") == name).drop("delivery")
        metrics.absorb(name, clean_readings(raw_df, numeric=True), data.cities)
    return metrics.read()
