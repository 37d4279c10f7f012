"""SCD Type 2 history of readings: every value of a reading with its validity interval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.columns import union_by_name
from skytally.operators.ranking import rank_within_group, running_total
from skytally.plans.inputs import WeatherData
from skytally.plans.updates.corrections import UPDATES_DATASET, split_updates
from skytally.sources.tables import publish_table
from skytally.workspace import resolve_output_folder, materialize_to_parquet

_READING_KEYS = ["city", "utc_time"]


def build_version_history(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per city, timestamp and 1-based ``version``, valid from its receipt until the next change.

    The original version is the minimum value read for the key, and has a null ``valid_from`` and ``update_id``.
    Among updates with the same ``received_at``, the largest id wins. No-op updates create no version, and a
    delete only closes the current one. Skewed keys are safe: a large group is never sorted in a single task.
    """
    latest_update = F.max(F.struct("update_id", "value")).alias("last")
    deduped_df = (
        updates.groupBy(*_READING_KEYS, "received_at")
        .agg(latest_update)
        .select(*_READING_KEYS, "received_at", "last.*")
    )
    deduped_df = materialize_to_parquet(deduped_df, "applied-updates")
    updated_keys_df = deduped_df.select(
        *_READING_KEYS, F.lit(True).alias("touched")
    ).distinct()
    originals_df = readings.groupBy(*_READING_KEYS).agg(F.min("value").alias("value"))
    originals_df = materialize_to_parquet(
        originals_df.join(updated_keys_df, _READING_KEYS, "left"), "original-values"
    )

    changes_df = _filter_changed_events(
        union_by_name([originals_df.filter("touched").drop("touched"), deduped_df])
    )
    version_increment = F.isnotnull("value").cast("int")
    numbered_df = materialize_to_parquet(
        running_total(
            changes_df,
            _READING_KEYS,
            [F.asc_nulls_first("received_at")],
            version_increment,
        ),
        "versions",
    )
    previous_version = (F.col("running") - version_increment).alias("running")
    valid_to_df = numbered_df.groupBy(*_READING_KEYS, previous_version).agg(
        F.min("received_at").alias("valid_to")
    )
    versions_df = numbered_df.filter("value IS NOT NULL").join(
        valid_to_df, [*_READING_KEYS, "running"], "left"
    )
    return union_by_name(
        [versions_df, originals_df.filter("touched IS NULL")]
    ).selectExpr(
        *_READING_KEYS,
        "int(coalesce(running, 1)) AS version",
        "value",
        "received_at AS valid_from",
        "valid_to",
        "update_id"
    )


def _filter_changed_events(events: DataFrame) -> DataFrame:
    """Keep the events whose value (null for a delete) differs from that of the previous event for the key."""
    ranked_df = materialize_to_parquet(
        rank_within_group(events, _READING_KEYS, [F.asc_nulls_first("received_at")]),
        "ordered-updates",
    )
    previous_df = ranked_df.selectExpr(
        *_READING_KEYS, "position + 1 AS position", "value AS earlier_value"
    )
    changed_df = ranked_df.join(
        previous_df, [*_READING_KEYS, "position"], "left"
    ).filter("NOT value <=> earlier_value")
    return materialize_to_parquet(changed_df.select(events.columns), "changes")


def temperature_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the temperature version history, so that previously published results can be traced to their inputs."""
    data = WeatherData.from_tables(spark, data_dir)
    history_df = build_version_history(
        data.readings("temperature"), split_updates(data.raw(UPDATES_DATASET))[0]
    )
    return publish_table(
        history_df,
        resolve_output_folder(spark, output_dir, "corrected") + "temperature_history",
    )
