"""A tiered archive that limits storage by downsampling old readings to hourly and then daily aggregates."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_second,
    from_epoch_second,
    epoch_month,
)
from skytally.operators.columns import union_by_name, union_with_label
from skytally.operators.partitioning import repartition_by_range
from skytally.operators.statistics import group_stats, merge_stats
from skytally.plans.inputs import WeatherData
from skytally.sources.filesystem import set_aside, list_subfolders
from skytally.sources.tables import BatchTable, create_empty_df, unsorted_writes
from skytally.workspace import resolve_output_folder

_PERIOD_KEYS = ["measure", "city", "period_start"]
_SCHEMA = (
    "measure string, city string, tier string, period_start timestamp_ntz, "
    "readings bigint, mean double, stdev double, min double, max double"
)


class TieredArchive:
    """An archive with ``raw``, ``hour`` and ``day`` tiers, where each row holds statistics of its source readings.

    Each rollup writes the affected month partitions as one new batch, and each month is read from the latest
    committed batch that contains it. A failure at any point therefore neither loses nor duplicates readings.
    """

    def __init__(
        self, spark: SparkSession, path: str, raw_days: int = 90, hourly_days: int = 365
    ):
        self._spark = spark
        self._path = path
        self._table = BatchTable(spark, path, _SCHEMA)
        self._raw_days = raw_days
        self._hourly_days = hourly_days

    def start(self, readings: DataFrame) -> None:
        """Initialize the archive with readings labelled by ``measure``. No-op if it is already initialized."""
        if not self._table.batches():
            stat_exprs = [
                "1L AS readings",
                "value AS mean",
                "0D AS stdev",
                "value AS min",
                "value AS max",
            ]
            period_exprs = [
                "measure",
                "city",
                "'raw' AS tier",
                "utc_time AS period_start",
            ]
            self._write(readings.selectExpr(*period_exprs, *stat_exprs))

    def age(self, as_of: date) -> None:
        """Replace rows that are past their tier's retention at the start of ``as_of`` with coarser aggregates."""
        target_tier = F.when(
            (F.col("tier") != "day") & _is_older_than(as_of, self._hourly_days), "day"
        )
        target_tier = target_tier.when(
            (F.col("tier") == "raw") & _is_older_than(as_of, self._raw_days), "hour"
        )
        (months,) = (
            self.read()
            .filter(target_tier.isNotNull())
            .agg(F.collect_set(_period_month()))
            .first()
        )
        if months:
            df = self.read(months)
            period_seconds = F.when(target_tier == "day", SECONDS_PER_DAY).otherwise(
                SECONDS_PER_HOUR
            )
            period_start = from_epoch_second(
                F.floor(epoch_second(F.col("period_start")) / period_seconds)
                * period_seconds
            )
            rollup_df = _aggregate_by_period(
                df.filter(target_tier.isNotNull()).withColumn(
                    "period_start", period_start
                )
            )
            tier = F.when(_is_older_than(as_of, self._hourly_days), "day").otherwise(
                "hour"
            )
            self._write(
                union_by_name(
                    [
                        df.filter(target_tier.isNull()),
                        rollup_df.withColumn("tier", tier),
                    ]
                )
            )
        for *superseded, _ in self._folders_by_month().values():
            for folder in superseded:
                set_aside(self._spark, folder, self._path)

    def read(self, months: list[int] | None = None) -> DataFrame:
        """Return the archived rows, optionally limited to the given ``epoch_month`` values."""
        paths = [
            folders[-1]
            for month, folders in self._folders_by_month().items()
            if months is None or month in months
        ]
        if not paths:
            return create_empty_df(self._spark, _SCHEMA)
        return (
            self._spark.read.schema(_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _write(self, df: DataFrame) -> None:
        batch_id = max(self._table.batches(), default=-1) + 1
        with unsorted_writes(self._spark):
            self._table.write(
                batch_id,
                df.withColumn("month", _period_month()),
                ["month"],
                compression="zstd",
            )

    def _folders_by_month(self) -> dict[int, list[str]]:
        folders = {}
        for batch_folder in map(self._table.folder, self._table.batches()):
            for partition in list_subfolders(self._spark, batch_folder):
                folders.setdefault(int(partition.removeprefix("month=")), []).append(
                    f"{batch_folder}/{partition}"
                )
        return folders


def _aggregate_by_period(df: DataFrame) -> DataFrame:
    """Aggregate to one row per period. Days expire whole, so a period never mixes raw readings and aggregates."""
    raw_df = df.filter("tier = 'raw'").select(
        *_PERIOD_KEYS, F.col("mean").alias("value")
    )
    hourly_df = (
        df.filter("tier = 'hour'").drop("tier").withColumnRenamed("readings", "samples")
    )
    raw_df, hourly_df = (
        repartition_by_range(tier_df, "period_start", "city")
        for tier_df in (raw_df, hourly_df)
    )
    return union_by_name(
        [group_stats(raw_df, _PERIOD_KEYS), merge_stats(hourly_df, _PERIOD_KEYS)]
    ).withColumnRenamed("samples", "readings")


def _period_month() -> Column:
    return epoch_month(F.col("period_start"))


def _is_older_than(as_of: date, days: int) -> Column:
    return F.to_date("period_start") < as_of - timedelta(days)


def age_out_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: tuple[date, ...] = (date(2017, 8, 1), date(2018, 2, 1)),
) -> DataFrame:
    """Archive all three measures, then apply the retention policy as of each date in order."""
    archive = TieredArchive(
        spark, resolve_output_folder(spark, output_dir, "aged") + "archive"
    )
    archive.start(
        union_with_label(
            "measure", WeatherData.from_tables(spark, data_dir).measure_readings()
        )
    )
    for as_of in dates:
        archive.age(as_of)
    return archive.read()
