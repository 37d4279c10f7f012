"""Streaming jobs that ingest, deduplicate and join individual readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.operators.cleaning import diagnose_readings
from skytally.operators.columns import union_by_name, union_with_label
from skytally.operators.partitioning import repartition_by_range
from skytally.plans.inputs import WeatherData
from skytally.plans.quality.validation import UNKNOWN_CITY
from skytally.sources.change_log import ChangeLog, cluster_by_time
from skytally.sources.layouts import LAYOUTS
from skytally.sources.tables import BatchTable
from skytally.streaming.inbox import backfill
from skytally.streaming.jobs import StreamJob, create_foreach_batch_job, persisted

_READING_KEYS = ["city", "utc_time"]
_TIME_SORT_KEYS = ["utc_time", "city"]
_SAMPLES_SCHEMA = "city string, country string, utc_time timestamp_ntz, local_time timestamp_ntz, value double"


def ingest_job(
    data: WeatherData, folder: str, measure: str = "temperature"
) -> StreamJob:
    """Append enriched readings to ``samples``, and invalid rows or rows with unknown cities to ``quarantine``.

    Both outputs share a single parse and a single city table join per micro-batch.
    """
    validated_df = diagnose_readings(data.raw(measure), numeric=True)
    layout = LAYOUTS[measure]
    samples_table = BatchTable(
        validated_df.sparkSession, folder + "samples", _SAMPLES_SCHEMA
    )
    quarantine_table = BatchTable(
        validated_df.sparkSession,
        folder + "quarantine",
        f"{layout.schema}, status string",
    )

    def route_readings(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter("fault IS NULL")
        with persisted(
            data.cities.narrowed_to(valid_df).place(valid_df, how="left")
        ) as enriched_df:
            matched_df = enriched_df.filter("country IS NOT NULL")
            samples_table.write(
                batch_id,
                matched_df.selectExpr(
                    "city", "country", "utc_time", "local_time", "number AS value"
                ),
            )
            rejected_df = union_by_name(
                [
                    batch_df.filter("fault IS NOT NULL"),
                    enriched_df.filter("country IS NULL"),
                ]
            )
            status = F.coalesce("fault", F.lit(UNKNOWN_CITY)).alias("status")
            quarantine_table.write(batch_id, rejected_df.select(*layout.fields, status))

    return create_foreach_batch_job(
        validated_df, folder, route_readings, samples_table.all_rows
    )


def deduplication_job(
    data: WeatherData, folder: str, measure: str = "temperature"
) -> StreamJob:
    """Append the first occurrence of each distinct reading to ``readings``.

    A state store would hold a second copy of every reading indefinitely and need one lookup per row.
    Instead, each micro-batch is deduplicated against the output table, reading only the hours that it covers.
    """
    readings_df = data.readings(measure)
    readings_log = _open_readings_log(readings_df, folder)

    def append_new_readings(batch_df: DataFrame, batch_id: int) -> None:
        readings_log.write(
            batch_id,
            _deduplicate_and_flag_new(readings_log, batch_df, batch_id).filter(
                "is_new"
            ),
            in_ranges=True,
        )

    return create_foreach_batch_job(
        readings_df, folder, append_new_readings, readings_log.read
    )


def pairing_job(
    data: WeatherData,
    folder: str,
    measures: tuple[str, str] = ("temperature", "humidity"),
) -> StreamJob:
    """Join two measures on city and timestamp, and append each distinct pair of values to ``pairs``.

    Both streams are deduplicated into one table. A pair is emitted in the micro-batch that completes it.
    """
    readings_df = union_with_label(
        "measure", {name: data.readings(name) for name in measures}
    )
    readings_log = _open_readings_log(readings_df, folder)
    measures_ddl = ", ".join(f"{name} double" for name in measures)
    pairs_table = BatchTable(
        readings_df.sparkSession,
        folder + "pairs",
        f"city string, utc_time timestamp_ntz, {measures_ddl}",
    )

    def append_new_pairs(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(
            _deduplicate_and_flag_new(readings_log, batch_df, batch_id)
        ) as deduplicated_df:
            readings_log.write(
                batch_id, deduplicated_df.filter("is_new"), in_ranges=True
            )
            pairs_table.write(batch_id, _join_new_pairs(deduplicated_df, *measures))

    return create_foreach_batch_job(
        readings_df, folder, append_new_pairs, pairs_table.all_rows
    )


def _open_readings_log(readings_df: DataFrame, folder: str) -> ChangeLog:
    return ChangeLog(
        readings_df.sparkSession,
        folder + "readings",
        readings_df.schema.toDDL(),
        cluster_by_time("utc_time", "city"),
    )


def _deduplicate_and_flag_new(
    readings_log: ChangeLog, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate the union of a micro-batch and the stored readings near its timestamps, flagging unseen ones as ``is_new``.

    Rows are range-partitioned by time, so the same shuffle also serves for pairing and writing the readings.
    """
    stored_df = readings_log.matching(
        batch_df, _READING_KEYS, before=batch_id, or_nearby=True
    ).withColumn("stored", F.lit(True))
    combined_df = repartition_by_range(
        union_by_name([batch_df, stored_df]), *_TIME_SORT_KEYS
    )
    return combined_df.groupBy(*batch_df.columns).agg(
        F.max("stored").isNull().alias("is_new")
    )


def _join_new_pairs(
    readings_df: DataFrame, left_measure: str, right_measure: str
) -> DataFrame:
    """Join two measures on city and timestamp, keeping the pairs in which at least one value is new."""
    right_reading = F.when(
        F.col("measure") == right_measure, F.struct("value", "is_new")
    )
    with_partners_df = readings_df.withColumn(
        "partners",
        F.collect_list(right_reading).over(Window.partitionBy(*_TIME_SORT_KEYS)),
    )
    pairs_df = with_partners_df.filter(F.col("measure") == left_measure).withColumn(
        "partner", F.explode("partners")
    )
    new_pairs_df = pairs_df.filter("is_new OR partner.is_new")
    return new_pairs_df.select(
        *_READING_KEYS,
        F.col("value").alias(left_measure),
        F.col("partner.value").alias(right_measure),
    )


def stream_ingest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming temperatures, add country and local time, and append them to a table exactly once."""
    return backfill(spark, data_dir, ["temperature"], ingest_job, output_dir)


def stream_deduplicate_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each distinct temperature reading once, no matter how often or how late duplicates arrive."""
    return backfill(spark, data_dir, ["temperature"], deduplication_job, output_dir)


def stream_pair_temperature_humidity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the independent temperature and humidity streams on city and timestamp."""
    return backfill(
        spark, data_dir, ["temperature", "humidity"], pairing_job, output_dir
    )
