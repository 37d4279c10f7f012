"""Names and schemas of the raw datasets."""

from dataclasses import dataclass

CITIES_DATASET = "city_attributes"
DESCRIPTIONS_DATASET = "weather_description"
MEASURES = ("humidity", "pressure", "temperature")
READING_DATASETS = (*MEASURES, DESCRIPTIONS_DATASET)

# Name prefix for denormalized datasets, whose rows include a time zone and need no join with the city table.
PREJOINED_PREFIX = "joined_"


@dataclass(frozen=True)
class Layout:
    """The schema of a raw dataset, with fields in file order and types as stored in its Parquet table.

    ``numeric`` indicates that ``value`` must be a valid number, regardless of its storage type.
    """

    schema: str
    numeric: bool = False

    @property
    def fields(self) -> list[str]:
        """The field names."""
        return [field.split()[0] for field in self.schema.split(",")]

    @property
    def has_zone(self) -> bool:
        """Whether rows include a time zone, and so need no join with the city table."""
        return "timezone" in self.fields


_READING_SCHEMA = "datetime string, city string, value string"
_ZONED_SCHEMA = "datetime string, timezone string, city string"

LAYOUTS = {
    CITIES_DATASET: Layout("city string, country string, timezone string"),
    DESCRIPTIONS_DATASET: Layout(_READING_SCHEMA),
    **{measure: Layout(_READING_SCHEMA, numeric=True) for measure in MEASURES},
    PREJOINED_PREFIX + DESCRIPTIONS_DATASET: Layout(f"{_ZONED_SCHEMA}, value string"),
    **{
        PREJOINED_PREFIX
        + measure: Layout(
            f"{_ZONED_SCHEMA}, country string, value double", numeric=True
        )
        for measure in MEASURES
    },
    "zoned_temperature": Layout(f"{_ZONED_SCHEMA}, value float", numeric=True),
    "temperature_updates": Layout(
        f"update_id bigint, received_at timestamp_ntz, kind string, {_READING_SCHEMA}",
        numeric=True,
    ),
    "csv_lines": Layout(
        "file_name string, line_no bigint, dataset string, line string"
    ),
}
