"""Merge late-arriving readings, corrections and deletes into a stored readings table.

For each city and timestamp, the most recently received update wins, with ties broken by the largest id.
A winning ``set`` leaves exactly one reading for that key and a winning ``delete`` leaves none.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import epoch_month
from skytally.functions.parsing import is_non_empty, parse_finite_decimal, parse_utc
from skytally.operators.columns import union_by_name, with_columns_no_inline
from skytally.operators.skew import bloom_anti_join
from skytally.plans.inputs import WeatherData
from skytally.sources.tables import publish_table, overwrite_partitions
from skytally.workspace import resolve_output_folder, materialize_to_parquet

UPDATES_DATASET = "temperature_updates"

_READING_KEYS = ["city", "utc_time"]


def split_updates(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed valid updates, with a null ``value`` for deletes, and the rejected rows unchanged."""
    kind = F.col("kind")
    parsed_value = F.when(kind == "set", parse_finite_decimal(F.col("value")))
    parsed_df = with_columns_no_inline(
        raw_df, {"utc_time": parse_utc(F.col("datetime")), "number": parsed_value}
    )
    is_valid_operation = kind.eqNullSafe("delete") | F.isnotnull("number")
    is_valid = (
        is_non_empty(F.col("city")) & F.isnotnull("utc_time") & is_valid_operation
    )
    valid_df = parsed_df.filter(is_valid).selectExpr(
        *_READING_KEYS, "number AS value", "update_id", "received_at"
    )
    return valid_df, parsed_df.filter(~is_valid).select(raw_df.columns)


def apply_updates(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each key into the readings. Deletes remain as rows with a null ``value``."""
    latest_update = F.max(F.struct("received_at", "update_id", "value")).alias("last")
    latest_df = materialize_to_parquet(
        updates.groupBy(*_READING_KEYS)
        .agg(latest_update)
        .select(*_READING_KEYS, "last.*"),
        "winning-updates",
    )
    return union_by_name(
        [
            bloom_anti_join(readings, latest_df.select(*_READING_KEYS), _READING_KEYS),
            latest_df,
        ]
    )


class ReadingTable:
    """A readings table, partitioned by UTC month, that supports upserts and deletes.

    Each row records the update that produced it, and deletes are stored as tombstones. Merges are
    therefore idempotent, and an update that is delivered after a newer one has no effect.
    """

    _SCHEMA = "city string, utc_time timestamp_ntz, value double, update_id bigint, received_at timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @classmethod
    def create(cls, readings: DataFrame, path: str) -> "ReadingTable":
        """Create or replace the table with the given readings."""
        publish_table(
            cls._with_period(readings.select(*_READING_KEYS, "value")), path, ["period"]
        )
        return cls(readings.sparkSession, path)

    def merge(self, updates: DataFrame) -> None:
        """Merge validated updates, reading and rewriting only the affected month partitions."""
        (periods,) = self._with_period(updates).agg(F.collect_set("period")).first()
        if not periods:
            return
        existing_df = self._rows().filter(F.col("period").isin(periods)).drop("period")
        all_updates_df = updates.unionByName(
            existing_df.filter("update_id IS NOT NULL")
        )
        merged_df = apply_updates(
            existing_df.filter("update_id IS NULL"), all_updates_df
        )
        overwrite_partitions(self._with_period(merged_df), self._path, ["period"])

    def read(self) -> DataFrame:
        """Return the current readings, each with the ``update_id`` that set it, if any."""
        return (
            self._rows()
            .filter("value IS NOT NULL")
            .select(*_READING_KEYS, "value", "update_id")
        )

    def _rows(self) -> DataFrame:
        return self._spark.read.schema(f"{self._SCHEMA}, period int").parquet(
            self._path
        )

    @staticmethod
    def _with_period(df: DataFrame) -> DataFrame:
        return df.withColumn("period", epoch_month(F.col("utc_time")))


def upsert_temperature_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the temperature readings, merge the update feed into them, and quarantine invalid updates."""
    data = WeatherData.from_tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "corrected")
    table = ReadingTable.create(data.readings("temperature"), folder + "temperature")
    valid_df, rejected_df = split_updates(data.raw(UPDATES_DATASET))
    publish_table(rejected_df, folder + "quarantine")
    table.merge(valid_df)
    return table.read()
