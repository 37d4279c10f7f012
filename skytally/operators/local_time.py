"""Convert UTC timestamps to local time in each row's time zone, accounting for daylight saving time.

Unrecognized zones, including a bare ``+02:00``, are treated as UTC.

``convert_timezone`` resolves the zone name again for every row, which costs more than reading and
parsing the row. Offsets therefore come from a small lookup table, and only rows within days of an offset
transition, or outside the precomputed years, fall back to ``convert_timezone``. The result is the same.
The table has one 9 KB row per zone name regardless of data size, so it is broadcast.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_second,
    from_epoch_second,
)
from skytally.operators.columns import with_columns_no_inline

_GMT_OFFSET_PATTERN = r"^GMT([+-])([01]?\d|2[0-3])(?::([0-5]\d))?\z"

# The only IANA name that Java does not support, and the zone it is an alias for.
_TAIWAN_ALIAS, _TAIWAN = "ROC", "Asia/Taipei"

# Offsets are precomputed for these years, in periods too short for any zone to change its offset and
# change it back.
_FIRST_SECOND = (date(2000, 1, 1) - date(1970, 1, 1)).days * SECONDS_PER_DAY
_LAST_SECOND = (date(2036, 1, 1) - date(1970, 1, 1)).days * SECONDS_PER_DAY
_PERIOD_SECONDS = 6 * SECONDS_PER_DAY


def zone_names(spark: SparkSession) -> list[str]:
    """Return the roughly 620 IANA names and three-letter ids of the cluster's JVM, excluding ``SystemV`` zones."""
    zone_id = spark._jvm.java.time.ZoneId
    id_lists = [
        zone_id.getAvailableZoneIds().toString(),
        zone_id.SHORT_IDS.keySet().toString(),
    ]
    names = {name for id_list in id_lists for name in id_list.strip("[]").split(", ")}
    return sorted(
        name for name in names | {_TAIWAN_ALIAS} if not name.startswith("SystemV/")
    )


def java_zone(zone_column: str = "timezone") -> Column:
    """Map a name from :func:`zone_names` to the zone id that Spark's built-in functions accept."""
    return F.when(F.col(zone_column) == _TAIWAN_ALIAS, _TAIWAN).otherwise(
        F.col(zone_column)
    )


def is_named_zone(spark: SparkSession, zone_column: str = "timezone") -> Column:
    """Return whether the column holds one of :func:`zone_names` (case-sensitive)."""
    quoted_names = ", ".join(f"'{name}'" for name in zone_names(spark))
    return F.expr(f"`{zone_column}` IN ({quoted_names})")


def is_known_zone(spark: SparkSession, zone_column: str = "timezone") -> Column:
    """Return whether the column holds a zone name or a fixed offset such as ``GMT+2`` or ``GMT-03:30``."""
    return is_named_zone(spark, zone_column) | F.col(zone_column).rlike(
        _GMT_OFFSET_PATTERN
    )


def with_local_time(readings: DataFrame) -> DataFrame:
    """Replace ``timezone`` with ``local_time``, ``local_day`` and ``local_hour``, derived from ``utc_time``."""
    spark = readings.sparkSession
    offset_table = _build_offset_table(spark, zone_names(spark)).drop("_zone")
    if not offset_table.storageLevel.useMemory:
        # The full table is 6 MB and identical for every job, so cache it for the session.
        offset_table.cache()
    with_offsets = readings.join(F.broadcast(offset_table), "timezone", "left")
    return _convert_to_local_time(
        with_offsets.withColumn(
            "_stated", F.when(F.isnull("_offsets"), _parse_gmt_offset())
        )
    )


class ZoneIndex:
    """Variant of :func:`with_local_time` for rows that get their zone from a join. Parses zones once per location.

    ``names`` must include every name from :func:`zone_names` that occurs among the locations.
    """

    def __init__(self, spark: SparkSession, names: Collection[str]):
        self._names = sorted(names)
        self._table = _build_offset_table(spark, self._names).drop("timezone")

    def resolve(self, locations: DataFrame) -> DataFrame:
        """Resolve each location's ``timezone`` to a zone index or a fixed offset ahead of the join."""
        zone_index = F.array_position(_array_literal(self._names), F.col("timezone"))
        return locations.withColumns(
            {
                "_zone": zone_index,
                "_stated": F.when(zone_index == 0, _parse_gmt_offset()),
            }
        )

    def with_local_time(self, joined: DataFrame) -> DataFrame:
        """Add local time columns to rows that were joined to the output of :meth:`resolve`."""
        return _convert_to_local_time(
            joined.join(F.broadcast(self._table), "_zone", "left").drop("_zone")
        )


def _convert_to_local_time(df: DataFrame) -> DataFrame:
    second = F.col("_second")
    lookup_offset = F.get(
        "_offsets", F.floor((second - _FIRST_SECOND) / _PERIOD_SECONDS).cast("int")
    )
    fallback_second = epoch_second(
        F.convert_timezone(F.lit("UTC"), java_zone(), "utc_time")
    )
    shifted = with_columns_no_inline(
        df.withColumn("_second", epoch_second(F.col("utc_time"))),
        {
            "_second": F.coalesce(
                second + F.coalesce("_stated", lookup_offset), fallback_second
            )
        },
    )
    return shifted.select(
        *[
            name
            for name in df.columns
            if name not in ("timezone", "_stated", "_offsets")
        ],
        from_epoch_second(second).alias("local_time"),
        F.expr(
            f"date_from_unix_date(int(floor(_second / {SECONDS_PER_DAY}))) AS local_day"
        ),
        F.expr(
            f"int(pmod(_second, {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR}) AS local_hour"
        ),
    )


def _parse_gmt_offset() -> Column:
    """Parse a ``timezone`` like ``GMT+hh:mm`` into seconds ahead of UTC. Any other string gives 0."""
    sign, hours, minutes = (
        F.regexp_extract("timezone", _GMT_OFFSET_PATTERN, group) for group in (1, 2, 3)
    )
    seconds = (
        F.lpad(hours, 2, "0").cast("int") * SECONDS_PER_HOUR
        + F.lpad(minutes, 2, "0").cast("int") * 60
    )
    return F.when(sign == "-", -1).otherwise(1) * seconds


def _array_literal(names: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(names)), " ")


def _build_offset_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return each zone's 1-based index, name and UTC offset per period (null for periods with a transition)."""
    zone_indices = spark.range(1, len(names) + 1).toDF("_zone")
    zones = zone_indices.withColumn(
        "timezone", F.element_at(_array_literal(names), F.col("_zone").cast("int"))
    )
    boundary_offsets = zones.withColumn("java_zone", java_zone()).selectExpr(
        "*",
        f"""transform(
            sequence({_FIRST_SECOND}L, {_LAST_SECOND}L, {_PERIOD_SECONDS}L),
            edge -> int(unix_seconds(from_utc_timestamp(timestamp_seconds(edge), java_zone)) - edge)
        ) AS edges""",
    )
    period_offsets_sql = (
        "transform(edges, (offset, i) -> if(offset = get(edges, i + 1), offset, NULL))"
    )
    return boundary_offsets.selectExpr(
        "_zone", "timezone", f"{period_offsets_sql} AS _offsets"
    )
