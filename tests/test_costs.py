"""Performance tests for the jobs' shuffle volume, bytes written and task memory usage."""

from datetime import datetime, timedelta

import pytest

from skytally.operators import partitioning
from skytally.operators.skew import bloom_anti_join
from skytally.plans.climate.hours import (
    measure_correlations,
    pressure_falls,
    trailing_day_stats,
)
from skytally.plans.ingest.enrichment import enrich_measures, hourly_observations
from skytally.plans.models.prediction import clear_sky_classifier, impute_humidity
from skytally.plans.quality.consolidation import consolidate_temperature_sources
from skytally.plans.questions.batch import weather_batch_restart
from skytally.plans.sky.conditions import metrics_by_condition
from skytally.plans.updates.ageing import age_out_readings
from skytally.plans.updates.incremental import incremental_country_metrics
from skytally.plans.updates.refresh import refresh_corrected_metrics
from skytally.session import BROADCAST_BYTES_KEY
from skytally.sources.layouts import MEASURES, READING_DATASETS
from skytally.sql_definitions import has_sql
from skytally.streaming.monitors import stream_latest_conditions
from skytally.streaming.questions import (
    stream_clear_cities,
    stream_country_metrics,
    stream_swing_ranking,
)
from skytally.streaming.readings import (
    stream_deduplicate_readings,
    stream_ingest_readings,
    stream_pair_temperature_humidity,
)
from tests.costs import recorded_costs
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    settings,
    write_archive,
    write_raw_file,
)

# Synthetic cities and readings. Each city reports every 19 hours for two years.
CITIES = [f"Town {index}" for index in range(4)]
READING_KEYS = [
    (str(datetime(2016, 1, 1) + timedelta(hours=19 * step)), city)
    for step in range(900)
    for city in CITIES
]
ROW_COUNT = len(READING_KEYS)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def make_readings(values):
    return [
        (*key, str(values[index % len(values)]))
        for index, key in enumerate(READING_KEYS)
    ]


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    updates = [
        (
            update_id,
            datetime(2017 + update_id % 2, 12, 31),
            "set" if update_id % 3 else "delete",
            *key,
            "300",
        )
        for update_id, key in enumerate(READING_KEYS[::41])
    ]
    return write_archive(
        tmp_path_factory.mktemp("network"),
        city_attributes=[(city, "X", "UTC") for city in CITIES],
        temperature=make_readings(range(270, 293)),
        humidity=make_readings(range(40, 57)),
        pressure=make_readings(range(1000, 1013)),
        weather_description=make_readings(["sky is clear", "mist", "rain"]),
        temperature_updates=updates,
    )


@pytest.fixture
def costs_of(spark, network, tmp_path):
    """Return a function that runs a job on `network`, checks it against any reference SQL and returns its costs."""

    def measure_costs(job):
        with recorded_costs(spark, tmp_path) as costs:
            if has_sql(job):
                assert_matches_sql(spark, job, network)
            else:
                assert job(spark, network).collect()
        return costs

    return measure_costs


@pytest.mark.parametrize(
    ("megabytes", "tasks"),
    [(0, 1), (400, 200), (1000, 200), (8000, 1000), (80_000, 10_000)],
)
def test_task_count_scales_with_input_size(spark, monkeypatch, megabytes, tasks):
    monkeypatch.setattr(partitioning, "_input_bytes", lambda df: megabytes * 2**20)
    assert partitioning.estimate_task_count(spark.range(1)) == tasks


def test_task_count_defaults_to_shuffle_partitions_for_unknown_input_size(spark):
    assert (
        partitioning.estimate_task_count(
            spark.sparkContext.parallelize([(1,)]).toDF("id int")
        )
        == 8
    )


def test_age_out_shuffles_only_expired_rows_once(costs_of):
    assert costs_of(age_out_readings).shuffled_rows < 1.3 * 3 * ROW_COUNT


def test_large_micro_batches_are_joined_in_one_shuffle_each(spark, costs_of):
    with settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        assert (
            costs_of(stream_pair_temperature_humidity).shuffled_rows
            < 2.5 * 2 * ROW_COUNT
        )


def test_large_micro_batches_are_staged_without_sort_and_deduplicated_in_one_shuffle_each(
    spark, costs_of
):
    with settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        costs = costs_of(stream_deduplicate_readings)
    assert costs.shuffled_rows < 2.5 * ROW_COUNT and not costs.sorts_to_publish(
        "temperature"
    )


def test_classifier_does_not_buffer_readings_during_scan(costs_of):
    assert costs_of(clear_sky_classifier).memory_of_scans(ROW_COUNT) == 0


def test_enrichment_writes_partitions_without_sort(costs_of):
    assert not costs_of(enrich_measures).sorts_to_publish("measures")


def test_hourly_observations_combine_four_datasets_in_one_shuffle(costs_of):
    costs = costs_of(hourly_observations)
    assert (
        costs.shuffled_rows == 4 * ROW_COUNT and costs.memory_of_scans(ROW_COUNT) == 0
    )


def test_sources_are_consolidated_in_one_shuffle(costs_of):
    assert costs_of(consolidate_temperature_sources).shuffled_rows < 1.1 * ROW_COUNT


def test_trailing_stats_shuffle_most_readings_only_once(costs_of):
    costs = costs_of(trailing_day_stats)
    assert (
        costs.shuffled_rows < 1.1 * ROW_COUNT and costs.memory_of_scans(ROW_COUNT) == 0
    )


def test_readings_are_joined_to_conditions_in_one_shuffle_without_preaggregation(
    costs_of,
):
    costs = costs_of(metrics_by_condition)
    assert (
        costs.shuffled_rows < 2.1 * ROW_COUNT and costs.memory_of_scans(ROW_COUNT) == 0
    )


def test_batch_run_csv_copies_are_much_smaller_than_uncompressed_text(costs_of):
    uncompressed_bytes = sum(len(f"{time},{city},00\n") for time, city in READING_KEYS)
    assert costs_of(weather_batch_restart).written_bytes < 4 * uncompressed_bytes / 3


def test_stream_ingest_stages_input_without_sort(costs_of):
    assert not costs_of(stream_ingest_readings).sorts_to_publish("temperature")


def test_latest_conditions_sorts_only_a_few_small_files_per_task(
    spark, costs_of, monkeypatch
):
    monkeypatch.setattr("skytally.streaming.inbox._ROWS_PER_FILE", 100, raising=False)
    with settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "4m",
        },
    ):
        costs = costs_of(stream_latest_conditions)
    assert costs.memory_of_scans(500) == 0


def test_stream_swing_ranking_stages_input_without_sort(costs_of):
    assert not costs_of(stream_swing_ranking).sorts_to_publish("temperature")


def test_updates_above_broadcast_threshold_do_not_shuffle_unaffected_readings(
    spark, costs_of
):
    with settings(spark, {BROADCAST_BYTES_KEY: "3000"}):
        assert costs_of(refresh_corrected_metrics).shuffled_rows < ROW_COUNT / 2


@pytest.mark.parametrize("limit", ["0", "128", "1000", "1000000"])
def test_bloom_anti_join_keeps_all_unmatched_rows_at_any_filter_size(spark, limit):
    rows = [(key,) for key in [*range(300), None] * 2]
    excluded_keys_df = spark.createDataFrame(
        [(key,) for key in [*range(0, 300, 3), 3, None]], "key int"
    )
    with settings(spark, {BROADCAST_BYTES_KEY: limit}):
        unmatched_df = bloom_anti_join(
            spark.createDataFrame(rows, "key long"), excluded_keys_df, ["key"]
        )
    assert_rows_equal(
        unmatched_df, [(key,) for (key,) in rows if key is None or key % 3]
    )


def test_humidity_imputation_shuffles_readings_and_hourly_aggregates_once_each(
    costs_of,
):
    costs = costs_of(impute_humidity)
    assert (
        costs.shuffled_rows < 4.1 * ROW_COUNT and costs.memory_of_scans(ROW_COUNT) == 0
    )


def test_incremental_batches_are_staged_without_sort(costs_of):
    assert not costs_of(incremental_country_metrics).sorts_to_publish("deliveries")


def test_correlations_do_not_buffer_readings_during_scan(costs_of):
    assert costs_of(measure_correlations).memory_of_scans(ROW_COUNT) == 0


@pytest.mark.parametrize("job", [measure_correlations, metrics_by_condition])
def test_scan_tasks_read_few_files_when_buffering_for_many_shuffle_partitions(
    spark, tmp_path_factory, tmp_path, monkeypatch, job
):
    data_dir = tmp_path_factory.mktemp("pieces")
    num_files = 20
    write_raw_file(
        data_dir / "city_attributes.parquet",
        "city_attributes",
        [(city, "X", "UTC") for city in CITIES],
    )
    rows = make_readings(range(270, 293))
    for name in READING_DATASETS:
        for index in range(num_files):
            write_raw_file(
                data_dir / f"{name}.parquet" / f"{index}.parquet",
                name,
                rows[index::num_files],
            )
    expected = collect_sorted_rows(job(spark, str(data_dir)))
    monkeypatch.setattr(partitioning, "_input_bytes", lambda df: 1700 * 2**20)
    large_file_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "4m",
    }
    with settings(
        spark, {**large_file_conf, MAX_PARTITION_BYTES_KEY: "128m"}
    ), recorded_costs(spark, tmp_path) as costs:
        spark.conf.unset(MAX_PARTITION_BYTES_KEY)
        assert_rows_equal(job(spark, str(data_dir)), expected)
    buffering_tasks = [task for task in costs.tasks if task["Peak Execution Memory"]]
    assert (
        expected
        and 0
        < max(task["Input Metrics"]["Records Read"] for task in buffering_tasks)
        <= ROW_COUNT / 4
    )


@pytest.mark.parametrize(
    ("megabytes", "chosen"), [(1000, {}), (8000, {MAX_PARTITION_BYTES_KEY: "64m"})]
)
def test_max_partition_bytes_is_unchanged_for_small_shuffle_or_explicit_config(
    spark, monkeypatch, megabytes, chosen
):
    monkeypatch.setattr(partitioning, "_input_bytes", lambda df: megabytes * 2**20)
    with settings(spark, chosen):
        partitioning.spread(spark.range(1), "id")
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == chosen.get(
            MAX_PARTITION_BYTES_KEY
        )


def test_stream_clear_cities_stages_input_without_sort(costs_of):
    assert not costs_of(stream_clear_cities).sorts_to_publish("weather_description")


def test_stream_country_metrics_stages_all_measures_without_sort(costs_of):
    assert not any(map(costs_of(stream_country_metrics).sorts_to_publish, MEASURES))


def test_pressure_falls_does_not_buffer_readings_during_scan(costs_of):
    assert costs_of(pressure_falls).memory_of_scans(ROW_COUNT) == 0
