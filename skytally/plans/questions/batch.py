"""Batch job that reads Avro or CSV inputs and writes up to five JSON Lines datasets."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import year_and_month
from skytally.functions.weather import season
from skytally.operators.cleaning import validate_error_policy
from skytally.operators.columns import nest, union_with_label, unnest
from skytally.operators.statistics import (
    STATISTICS,
    group_stats,
    merge_means,
    merge_stats,
)
from skytally.plans.inputs import WeatherData, export_tables
from skytally.plans.questions.clear_sky import (
    CLEAR_CITIES_DATASET,
    CLEAR_SPRING_RULE,
    ClearSkyRule,
    find_clear_cities,
)
from skytally.plans.questions.metrics import (
    COUNTRY_MONTH_KEYS,
    METRICS_STRUCT_FIELDS,
    compute_dataset_monthly_stats,
    metrics_dataset_name,
    to_metrics_records,
)
from skytally.plans.questions.swing import (
    CITY_SEASON_KEYS,
    MIDDAY_SWING_RULE,
    RANK_STRUCT_FIELDS,
    SWING_DATASET,
    SwingRule,
    compare_ranks,
)
from skytally.session import run_concurrently
from skytally.sources.datasets import check_format
from skytally.sources.filesystem import is_complete
from skytally.sources.json_lines import read_json_lines, write_all_json_lines
from skytally.sources.layouts import (
    CITIES_DATASET,
    DESCRIPTIONS_DATASET,
    MEASURES,
    PREJOINED_PREFIX,
    READING_DATASETS,
)
from skytally.workspace import (
    new_temp_path,
    resolve_output_folder,
    materialize_to_parquet,
)

_METRICS_DATASETS = [metrics_dataset_name(measure) for measure in MEASURES]
_METRICS_SCHEMA = "struct<mean: double, stdev: double, min: double, max: double>"
_RANK_SCHEMA = "struct<position: int, value: double>"

# Maps each output dataset to the input it is derived from.
_INPUT_BY_OUTPUT = {
    CLEAR_CITIES_DATASET: DESCRIPTIONS_DATASET,
    **dict(zip(_METRICS_DATASETS, MEASURES)),
    SWING_DATASET: "temperature",
}

OUTPUT_SCHEMAS = {
    CLEAR_CITIES_DATASET: "year int, city string",
    **dict.fromkeys(
        _METRICS_DATASETS,
        f"year int, month int, country string, metrics {_METRICS_SCHEMA}",
    ),
    SWING_DATASET: f"country string, city string, newRank {_RANK_SCHEMA}, oldRank {_RANK_SCHEMA}",
}


@dataclass(frozen=True)
class BatchConfig:
    """Batch job configuration. Both base paths are string prefixes, so directories need a trailing slash.

    ``need_join`` selects the input layout: readings plus a city table, or readings prejoined with their
    time zone and country. ``on_error`` sets the policy for invalid rows: ``fail`` the run or ``drop`` them.
    """

    input_base_path: str = "data/inputs/processed/need-join/"
    output_base_path: str = "data/outputs/core/"
    input_format: str = "avro"
    need_join: bool = True
    clear_cities_query_enabled: bool = True
    country_metrics_query_enabled: bool = True
    max_diff_countries_query_enabled: bool = True
    on_error: str = "fail"
    csv_multiline: bool = False
    clear_rule: ClearSkyRule = CLEAR_SPRING_RULE
    swing_rule: SwingRule = MIDDAY_SWING_RULE

    def __post_init__(self) -> None:
        check_format(self.input_format)
        validate_error_policy(self.on_error)

    @property
    def outputs(self) -> list[str]:
        """Names of the datasets written by the enabled queries."""
        return [
            *([CLEAR_CITIES_DATASET] if self.clear_cities_query_enabled else []),
            *(_METRICS_DATASETS if self.country_metrics_query_enabled else []),
            *([SWING_DATASET] if self.max_diff_countries_query_enabled else []),
        ]


def run_batch(
    spark: SparkSession, config: BatchConfig, only: Collection[str] | None = None
) -> list[str]:
    """Write the enabled queries' datasets, optionally restricted to ``only``, and return their names.

    Each input is scanned once, and only if a selected dataset depends on it. Other output directories
    are left untouched.
    """
    output_names = [name for name in config.outputs if only is None or name in only]
    data = WeatherData.from_files(
        spark,
        config.input_base_path,
        config.input_format,
        config.on_error,
        config.csv_multiline,
    )

    def process_source(source: str) -> None:
        write_all_json_lines(
            spark,
            _build_output_datasets(data, source, output_names, config),
            config.output_base_path,
        )

    run_concurrently(
        spark, process_source, {_INPUT_BY_OUTPUT[name] for name in output_names}
    )
    return output_names


def _build_output_datasets(
    data: WeatherData, source: str, output_names: Collection[str], config: BatchConfig
) -> dict[str, DataFrame]:
    """Build the selected output datasets derived from ``source``, keyed by dataset name."""
    input_name = source if config.need_join else PREJOINED_PREFIX + source
    if source == DESCRIPTIONS_DATASET:
        transform = partial(find_clear_cities, rule=config.clear_rule)
        return {
            CLEAR_CITIES_DATASET: data.samples(
                input_name, config.clear_rule.needed_rows(), per_city=transform
            )
        }
    if source != _INPUT_BY_OUTPUT[SWING_DATASET] or SWING_DATASET not in output_names:
        return {
            metrics_dataset_name(source): to_metrics_records(
                compute_dataset_monthly_stats(data, input_name)
            )
        }
    rule = config.swing_rule
    include_metrics = metrics_dataset_name(source) in output_names
    pruning_filter = None if include_metrics else rule.needed_rows()
    city_months = materialize_to_parquet(
        data.samples(
            input_name,
            pruning_filter,
            per_city=partial(_aggregate_city_months, rule=rule),
        ),
        "city-months",
    )
    outputs = {SWING_DATASET: _build_swing_records(city_months, rule)}
    if include_metrics:
        outputs[metrics_dataset_name(source)] = to_metrics_records(
            merge_stats(city_months, COUNTRY_MONTH_KEYS)
        )
    return outputs


def _aggregate_city_months(temperatures: DataFrame, rule: SwingRule) -> DataFrame:
    """Pre-aggregate at a grain that serves both temperature queries, to avoid rescanning or caching samples."""
    keys = [
        "country",
        "city",
        *year_and_month("local_day"),
        rule.in_hours().alias("midday"),
    ]
    return group_stats(temperatures, keys)


def _build_swing_records(city_months: DataFrame, rule: SwingRule) -> DataFrame:
    with_season = city_months.withColumn("season", season(F.col("month"), rule.seasons))
    means = merge_means(with_season.filter("midday AND season > 0"), CITY_SEASON_KEYS)
    return nest(compare_ranks(means, rule), RANK_STRUCT_FIELDS)


def get_resume_config(spark: SparkSession, config: BatchConfig) -> BatchConfig:
    """Return a config that resumes an interrupted run by disabling queries whose outputs are complete."""
    missing = {
        name
        for name in config.outputs
        if not is_complete(spark, config.output_base_path + name)
    }
    return replace(
        config,
        clear_cities_query_enabled=CLEAR_CITIES_DATASET in missing,
        country_metrics_query_enabled=not missing.isdisjoint(_METRICS_DATASETS),
        max_diff_countries_query_enabled=SWING_DATASET in missing,
    )


def read_batch_outputs(spark: SparkSession, output_base_path: str) -> DataFrame:
    """Read all five outputs into one flattened DataFrame. Columns missing from a ``dataset`` are null."""
    outputs = {
        name: read_json_lines(spark, output_base_path + name, schema)
        for name, schema in OUTPUT_SCHEMAS.items()
    }
    flattened = unnest(
        union_with_label("dataset", outputs),
        {**METRICS_STRUCT_FIELDS, **RANK_STRUCT_FIELDS},
    )
    rank_columns = [
        column for fields in RANK_STRUCT_FIELDS.values() for column in fields.values()
    ]
    return flattened.select(
        "dataset", *COUNTRY_MONTH_KEYS, "city", *STATISTICS, *rank_columns
    )


def weather_batch_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive's readings and city table to Avro, then run all three queries on the export."""
    config = _export_inputs(spark, data_dir, output_dir, "avro", need_join=True)
    run_batch(spark, config)
    return read_batch_outputs(spark, config.output_base_path)


def weather_batch_run_prejoined_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all three queries on a CSV export prejoined with time zone and country, without a city table."""
    config = _export_inputs(spark, data_dir, output_dir, "csv", need_join=False)
    run_batch(spark, config)
    return read_batch_outputs(spark, config.output_base_path)


def weather_batch_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart on CSV inputs: stop after writing two datasets, then resume in a second run.

    The result matches an uninterrupted run, showing that a deployment can recover from an interruption.
    """
    config = _export_inputs(spark, data_dir, output_dir, "csv", need_join=True)
    run_batch(
        spark, config, only=[CLEAR_CITIES_DATASET, metrics_dataset_name("humidity")]
    )
    run_batch(spark, replace(config, clear_cities_query_enabled=False))
    return read_batch_outputs(spark, config.output_base_path)


def _export_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    file_format: str,
    need_join: bool,
) -> BatchConfig:
    names = (
        [CITIES_DATASET, *READING_DATASETS]
        if need_join
        else [PREJOINED_PREFIX + name for name in READING_DATASETS]
    )
    base_path = new_temp_path(spark, "inputs")
    export_tables(spark, data_dir, names, base_path, file_format, csv_gzip=True)
    return BatchConfig(
        input_base_path=base_path,
        output_base_path=resolve_output_folder(spark, output_dir, "answers"),
        input_format=file_format,
        need_join=need_join,
        on_error="drop",
    )
