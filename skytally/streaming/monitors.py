"""Streaming weather monitors: latest conditions, 24-hour sliding means and frost episodes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_HOUR, add_seconds, epoch_second
from skytally.functions.weather import FREEZING_POINT, is_plausible
from skytally.operators.cleaning import diagnose_readings
from skytally.operators.columns import union_with_label
from skytally.operators.statistics import group_stats
from skytally.plans.inputs import WeatherData
from skytally.sources.change_log import ChangeLog, cluster_by_hash
from skytally.sources.layouts import LAYOUTS, PREJOINED_PREFIX, READING_DATASETS
from skytally.streaming.inbox import backfill
from skytally.streaming.jobs import (
    StreamJob,
    create_foreach_batch_job,
    create_upsert_job,
)

_EPISODES_SCHEMA = "city string, first_time timestamp_ntz, last_time timestamp_ntz, readings bigint, low double"


def latest_conditions_job(data: WeatherData, folder: str) -> StreamJob:
    """Maintain the latest raw value and the row count per city and dataset. Ties go to the smallest string."""
    validated_dfs = {
        name: diagnose_readings(data.raw(name), LAYOUTS[name].numeric)
        for name in READING_DATASETS
    }
    latest_reading = F.min(
        F.struct((-epoch_second(F.col("utc_time"))).alias("age"), "value")
    )
    latest_df = (
        union_with_label("dataset", validated_dfs)
        .filter("fault IS NULL")
        .groupBy("city", "dataset")
        .agg(
            F.max("utc_time").alias("utc_time"),
            latest_reading["value"].alias("value"),
            F.count("*").alias("readings"),
        )
    )
    return create_upsert_job(
        latest_df,
        ["city", "dataset"],
        cluster_by_hash("city"),
        folder,
        "latest_conditions",
    )


def sliding_means_job(
    data: WeatherData, folder: str, length: str = "24 hours", step: str = "6 hours"
) -> StreamJob:
    """Maintain temperature statistics per country over sliding windows of UTC event time."""
    readings_df = data.readings(PREJOINED_PREFIX + "temperature")
    windowed_df = readings_df.withColumn(
        "period_start", F.window("utc_time", length, step)["start"]
    )
    keys = ["country", "period_start"]
    return create_upsert_job(
        group_stats(windowed_df, keys).drop("stdev"),
        keys,
        cluster_by_hash("country"),
        folder,
        "sliding_means",
    )


def frost_episodes_job(
    data: WeatherData, folder: str, gap_seconds: int = 6 * SECONDS_PER_HOUR
) -> StreamJob:
    """Maintain frost episodes per city: runs of freezing readings less than ``gap_seconds`` apart.

    A session window would shuffle all of a city's readings to one task and needs a watermark to emit.
    Instead, the state holds one aggregate per time slot of ``gap_seconds``, since all readings in a slot belong
    to the same episode. Each micro-batch re-sessionizes its cities' slots, so a late reading can merge two episodes.
    """
    frost_df = data.readings("temperature").filter(
        is_plausible("temperature") & (F.col("value") < FREEZING_POINT)
    )
    slots_df = frost_df.groupBy(
        "city", F.floor(epoch_second(F.col("utc_time")) / gap_seconds).alias("slot")
    ).agg(
        F.min("utc_time").alias("first_time"),
        F.max("utc_time").alias("last_time"),
        F.count("*").alias("readings"),
        F.min("value").alias("low"),
    )
    spark = slots_df.sparkSession
    clustering = cluster_by_hash("city")
    slots_table = ChangeLog(
        spark,
        folder + "frost_slots",
        slots_df.schema.toDDL(),
        clustering,
        replace_by=["city", "slot"],
    )
    episodes_table = ChangeLog(
        spark,
        folder + "frost_episodes",
        _EPISODES_SCHEMA,
        clustering,
        replace_by=["city"],
    )

    def update_episodes(changed_slots_df: DataFrame, batch_id: int) -> None:
        slots_table.write(batch_id, changed_slots_df)
        episodes_table.write(
            batch_id,
            _sessionize_slots(
                slots_table.matching(changed_slots_df, ["city"]), gap_seconds
            ),
        )

    return create_foreach_batch_job(
        slots_df, folder, update_episodes, episodes_table.read
    )


def _sessionize_slots(slots_df: DataFrame, gap_seconds: int) -> DataFrame:
    city_window = Window.partitionBy("city").orderBy("slot")
    is_new_episode = F.col("first_time") >= add_seconds(
        F.lag("last_time").over(city_window), F.lit(gap_seconds)
    )
    return (
        slots_df.withColumn("episode", F.count_if(is_new_episode).over(city_window))
        .groupBy("city", "episode")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("readings").alias("readings"),
            F.min("low").alias("low"),
        )
        .drop("episode")
    )


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest temperature, humidity, pressure and description for each city."""
    return backfill(
        spark, data_dir, READING_DATASETS, latest_conditions_job, output_dir
    )


def stream_sliding_country_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain temperature statistics per country over 24-hour event-time windows that slide every six hours."""
    return backfill(
        spark,
        data_dir,
        [PREJOINED_PREFIX + "temperature"],
        sliding_means_job,
        output_dir,
    )


def stream_frost_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each city's freezing readings into episodes as they arrive."""
    return backfill(spark, data_dir, ["temperature"], frost_episodes_job, output_dir)
