"""Convert raw datasets into the typed rows that all jobs use as input.

A *reading* is a raw row that passed validation. A *sample* is a reading enriched with a country and
local time (``local_time``, ``local_day`` and ``local_hour``), either from the city table or, in the
pre-joined layout, from its own fields.
"""

from collections.abc import Callable, Iterable
from copy import copy
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.weather import is_plausible
from skytally.operators.cleaning import clean_readings, filter_complete_rows
from skytally.operators.columns import union_by_name, union_with_label
from skytally.operators.local_time import ZoneIndex, is_named_zone, with_local_time
from skytally.operators.skew import (
    find_hot_keys,
    lookup_join,
    measure_bytes,
    estimated_broadcast_bytes,
)
from skytally.session import get_broadcast_threshold, run_concurrently
from skytally.sources.datasets import read_dataset, write_dataset
from skytally.sources.layouts import CITIES_DATASET, LAYOUTS, MEASURES
from skytally.sources.tables import read_raw_table
from skytally.workspace import checkpoint, new_temp_path

PerCityTransform = Callable[[DataFrame], DataFrame]


def _identity(samples: DataFrame) -> DataFrame:
    return samples


class CityTable:
    """Lookup table of valid city entries. Its size is estimated once to decide whether joins can broadcast it.

    If it is too large, only the entries for the few hot keys (skewed cities) are broadcast, so their rows
    avoid a shuffle. All other rows are shuffled once by city, without replicating any entries.
    """

    def __init__(self, raw_df: DataFrame, on_error: str = "drop"):
        self.entries = filter_complete_rows(raw_df, on_error)
        named_zones = F.collect_set(
            F.when(is_named_zone(raw_df.sparkSession), F.col("timezone"))
        )
        self._bytes, zones = self.entries.agg(
            estimated_broadcast_bytes(self.entries), named_zones
        ).first()
        self._zones = ZoneIndex(raw_df.sparkSession, zones)
        self._census: DataFrame | None = None

    @property
    def fits_broadcast(self) -> bool:
        """Whether the entries fit within the broadcast threshold, so joins need no shuffle."""
        return self._bytes <= get_broadcast_threshold(self.entries.sparkSession)

    def counting_in(self, keys_df: DataFrame) -> "CityTable":
        """Return a copy that detects hot keys in ``keys_df``, which is cheaper to scan than the join input."""
        table = copy(self)
        table._census = keys_df
        return table

    def narrowed_to(self, batch_df: DataFrame) -> "CityTable":
        """Return the table for a batch. A large table is semi-joined to the batch's cities if they can be broadcast."""
        batch_cities = batch_df.select("city").distinct()
        if self.fits_broadcast or measure_bytes(batch_cities) > get_broadcast_threshold(
            self.entries.sparkSession
        ):
            return self
        return CityTable(
            checkpoint(
                self.entries.join(F.broadcast(batch_cities), "city", "left_semi")
            )
        )

    def place(
        self,
        readings: DataFrame,
        how: str = "inner",
        per_city: PerCityTransform = _identity,
    ) -> DataFrame:
        """Add the country and local time. Duplicate city entries duplicate rows; an inner join drops unmatched rows.

        ``per_city`` is a transform that processes each city independently, such as an aggregation by city.
        Passing it here lets it reuse the join's partitioning and avoid an extra shuffle.
        """
        joined_dfs = self._join(readings, self._zones.resolve(self.entries), how)
        return union_by_name(
            per_city(self._zones.with_local_time(joined_df)) for joined_df in joined_dfs
        )

    def with_country(self, df: DataFrame, once_per_country: bool = False) -> DataFrame:
        """Join each row to the ``country`` of every matching city entry, optionally deduplicating the entries first."""
        countries = self.entries.select("city", "country")
        return union_by_name(
            self._join(
                df, countries.distinct() if once_per_country else countries, "inner"
            )
        )

    def with_listed(self, df: DataFrame) -> DataFrame:
        """Add a ``listed`` flag for whether the row's city has a valid entry. No rows are dropped or duplicated."""
        listed_cities = self.entries.select(
            "city", F.lit(True).alias("listed")
        ).distinct()
        return union_by_name(self._join(df, listed_cities, "left")).withColumn(
            "listed", F.col("listed").isNotNull()
        )

    def _join(self, df: DataFrame, entries: DataFrame, how: str) -> list[DataFrame]:
        """Join on ``city`` with skew handling, returning DataFrames that cover disjoint sets of cities."""
        if self.fits_broadcast:
            return [df.join(F.broadcast(entries), "city", how)]
        hot_keys = find_hot_keys(df if self._census is None else self._census, "city")
        if not hot_keys:
            return [df.join(entries.hint("merge"), "city", how)]
        in_hot_keys = F.col("city").isin([key for key in hot_keys if key is not None])
        is_hot_key = (
            (F.isnull("city") | in_hot_keys)
            if None in hot_keys
            else (F.isnotnull("city") & in_hot_keys)
        )
        return [
            df.filter(~is_hot_key).join(entries.hint("merge"), "city", how),
            lookup_join(
                df.filter(is_hot_key), entries.filter(is_hot_key), ["city"], how
            ),
        ]


class WeatherData:
    """Access a source's datasets by name at each stage from raw to enriched. Datasets are read on demand.

    ``on_error`` sets how rows with a null, empty or malformed field are handled: ``drop`` or ``fail``.
    """

    def __init__(self, reader: Callable[[str], DataFrame], on_error: str = "drop"):
        self._read = reader
        self._on_error = on_error
        self._cities: CityTable | None = None
        self._cities_lock = Lock()

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "WeatherData":
        """Open an archive with one Parquet table per dataset. Invalid rows are dropped."""
        return cls(partial(read_raw_table, spark, data_dir))

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        base_path: str,
        file_format: str,
        on_error: str,
        csv_multiline: bool = False,
    ) -> "WeatherData":
        """Open Avro or CSV datasets under a base path."""
        return cls(
            lambda name: read_dataset(
                spark, base_path, name, file_format, csv_multiline
            ),
            on_error,
        )

    @property
    def cities(self) -> CityTable:
        """The city table, lazily initialized and sized only once, even when jobs run concurrently."""
        with self._cities_lock:
            if self._cities is None:
                self._cities = CityTable(self.raw(CITIES_DATASET), self._on_error)
            return self._cities

    def cities_for(self, *names: str) -> CityTable:
        """Return the city table for joining with these datasets. Hot keys are detected on the unparsed rows."""
        if self.cities.fits_broadcast:
            return self.cities
        return self.cities.counting_in(
            union_by_name(self.raw(name).select("city") for name in names)
        )

    def raw(self, name: str) -> DataFrame:
        """Return a dataset's raw, unvalidated rows."""
        return self._read(name)

    def readings(self, name: str, prefilter: Column | None = None) -> DataFrame:
        """Return a dataset's valid rows: ``city``, ``utc_time``, ``value`` and any location fields it includes.

        ``prefilter`` is a predicate from :mod:`skytally.functions.pruning` that filters rows before parsing.
        It is ignored when invalid rows fail the job, because every row must then be validated.
        """
        raw_df = self.raw(name)
        if prefilter is not None and self._on_error == "drop":
            raw_df = raw_df.filter(prefilter)
        return clean_readings(raw_df, LAYOUTS[name].numeric, self._on_error)

    def samples(
        self,
        name: str,
        prefilter: Column | None = None,
        per_city: PerCityTransform = _identity,
    ) -> DataFrame:
        """Return a dataset's :meth:`readings` with local time and, where available, ``country``.

        ``per_city`` is applied as in :meth:`CityTable.place`.
        """
        readings = self.readings(name, prefilter)
        if LAYOUTS[name].has_zone:
            return per_city(with_local_time(readings))
        return self.cities_for(name).place(readings, per_city=per_city)

    def plausible_readings(self, measure: str) -> DataFrame:
        """Return a measure's readings, excluding out-of-range values such as sensor error codes."""
        return self.readings(measure).filter(is_plausible(measure))

    def plausible_samples(self, measure: str) -> DataFrame:
        """Return :meth:`plausible_readings` enriched with country and local time."""
        return self.cities_for(measure).place(self.plausible_readings(measure))

    def measure_readings(self) -> dict[str, DataFrame]:
        """Return the humidity, pressure and temperature readings, keyed by measure name."""
        return {name: self.readings(name) for name in MEASURES}

    def measure_samples(self) -> DataFrame:
        """Return the union of humidity, pressure and temperature samples, labeled by a ``measure`` column."""
        return self.cities_for(*MEASURES).place(
            union_with_label("measure", self.measure_readings())
        )


def export_tables(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    base_path: str,
    file_format: str,
    csv_gzip: bool = False,
) -> None:
    """Copy archived tables unchanged to Avro or CSV datasets."""

    def export_table(name: str) -> None:
        write_dataset(
            read_raw_table(spark, data_dir, name),
            base_path,
            name,
            file_format,
            csv_gzip,
        )

    run_concurrently(spark, export_table, names)


def export_and_load(
    spark: SparkSession, data_dir: str, names: Iterable[str], file_format: str
) -> WeatherData:
    """Export archived tables to a new temporary folder and open the exported files, dropping invalid rows."""
    base_path = new_temp_path(spark, "inputs")
    export_tables(spark, data_dir, names, base_path, file_format)
    return WeatherData.from_files(spark, base_path, file_format, "drop")
