"""Stream Parquet files from an inbox folder, and backfill streaming jobs from the archive."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.plans.inputs import WeatherData
from skytally.session import run_concurrently
from skytally.sources.filesystem import (
    exists,
    create_folder,
    move_folder,
    list_subfolders,
)
from skytally.sources.layouts import CITIES_DATASET, LAYOUTS
from skytally.sources.tables import publish_table, read_raw_table, unsorted_writes
from skytally.streaming.jobs import StreamJob
from skytally.workspace import resolve_output_folder

# Cap the input per core so that a backlog is processed in micro-batches of bounded size.
_BATCH_BYTES_PER_CORE = 128 * 2**20

# A scan cannot split a row group, so write deliveries as small files that can be read in parallel.
_ROWS_PER_FILE = 500_000


def read_input_streams(
    spark: SparkSession, inbox_dir: str, raw_cities: DataFrame
) -> WeatherData:
    """Read each ``{inbox_dir}/{dataset}`` folder as a file stream, alongside a static city table."""
    max_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism

    def read_dataset(name: str) -> DataFrame:
        if name == CITIES_DATASET:
            return raw_cities
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
        )
        return reader.schema(LAYOUTS[name].schema).parquet(f"{inbox_dir}/{name}")

    return WeatherData(read_dataset)


def backfill(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[str],
    build_job: Callable[[WeatherData, str], StreamJob],
    output_dir: str | None = None,
    num_deliveries: int = 3,
) -> DataFrame:
    """Replay full archived datasets through a job in several deliveries and return its final result.

    Rows are assigned round-robin, so every delivery spans the whole archive and most rows arrive late.
    The job stops after each delivery and resumes from its checkpoint for the next. If rebuilt on the
    same folder, it continues with any new files in that folder's ``inbox``. Deliveries are staged only
    once per folder, so a second backfill into the same folder just completes the first.
    """
    folder = resolve_output_folder(spark, output_dir, "backfill")

    def stage_deliveries(name: str) -> None:
        delivery_col = F.pmod(F.monotonically_increasing_id(), F.lit(num_deliveries))
        df = read_raw_table(spark, data_dir, name).withColumn("delivery", delivery_col)
        if not exists(spark, f"{folder}pending/{name}"):
            publish_table(
                df,
                f"{folder}pending/{name}",
                ["delivery"],
                maxRecordsPerFile=_ROWS_PER_FILE,
            )
        create_folder(spark, f"{folder}inbox/{name}")

    with unsorted_writes(spark):
        run_concurrently(spark, stage_deliveries, datasets)
    input_streams = read_input_streams(
        spark, f"{folder}inbox", read_raw_table(spark, data_dir, CITIES_DATASET)
    )
    job = build_job(input_streams, folder)
    for delivery_id in range(num_deliveries):
        for name in datasets:
            if f"delivery={delivery_id}" in list_subfolders(
                spark, f"{folder}pending/{name}"
            ):
                move_folder(
                    spark,
                    f"{folder}pending/{name}/delivery={delivery_id}",
                    f"{folder}inbox/{name}/delivery-{delivery_id}",
                )
        job.catch_up()
    return job.result()
