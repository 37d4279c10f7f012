"""Tests for boundary cases of the three core queries and for the batch application that runs them."""

import json
from dataclasses import replace

import pytest

from skytally.__main__ import main, parse_arguments
from skytally.plans.inputs import WeatherData, export_tables
from skytally.plans.questions.batch import (
    OUTPUT_SCHEMAS,
    BatchConfig,
    read_batch_outputs,
    run_batch,
    get_resume_config,
)
from skytally.plans.questions.clear_sky import (
    ClearSkyRule,
    clear_cities,
    find_clear_cities,
)
from skytally.plans.questions.metrics import country_metrics
from skytally.plans.questions.swing import (
    SwingRule,
    compare_ranks,
    season_means,
    seasonal_swing_ranking,
)
from skytally.sources.layouts import (
    CITIES_DATASET,
    MEASURES,
    PREJOINED_PREFIX,
    READING_DATASETS,
)
from tests.boundary_rows import (
    SWING_CITY_ENTRIES,
    SWING_READINGS,
    make_spring_descriptions,
)
from tests.support import assert_rows_equal, collect_sorted_rows, write_archive


def read_json_records(directory):
    return [
        json.loads(line)
        for file in directory.glob("part-*")
        for line in file.read_text().splitlines()
    ]


def test_clear_cities_threshold_boundaries(spark, archive):
    utc_cities = [
        "Exact",
        "Repeats",
        "Short Day",
        "Two Months",
        "Capitals",
        "Listed Twice",
        "Listed Twice",
    ]
    data_dir = archive(
        city_attributes=[
            *[(city, "X", "UTC") for city in utc_cities],
            ("Shifted", "X", "America/New_York"),
        ],
        weather_description=[
            *make_spring_descriptions("Exact"),
            *make_spring_descriptions("Exact", text="rain"),
            *make_spring_descriptions("Repeats", hours=[*range(10)] * 2),
            *make_spring_descriptions("Listed Twice", hours=range(10)),
            *make_spring_descriptions("Short Day")[:-1],
            *make_spring_descriptions("Two Months", months=(3, 4, 6)),
            *make_spring_descriptions("Capitals", text="Sky is Clear"),
            *make_spring_descriptions("Shifted"),
            *make_spring_descriptions("Unlisted"),
        ],
    )
    assert_rows_equal(
        clear_cities(spark, data_dir),
        [(2016, "Exact"), (2016, "Repeats"), (2016, "Listed Twice")],
    )
    descriptions_df = WeatherData.from_tables(spark, data_dir).samples(
        "weather_description"
    )
    assert_rows_equal(
        find_clear_cities(descriptions_df, ClearSkyRule(months=(6, 6))),
        [(2016, "Two Months")],
    )


def test_country_metrics_pool_samples_and_use_population_stddev(
    spark, archive, tmp_path
):
    values_by_city = {"A": (2, 4, 4, 4, 5, 5), "B": (7, 9), "C": (100,)}
    data_dir = archive(
        city_attributes=[("A", "X", "UTC"), ("B", "X", "UTC"), ("C", "Y", "UTC")],
        temperature=[
            ("2016-01-09 08:00:00", city, str(value))
            for city in values_by_city
            for value in values_by_city[city]
        ],
    )
    expected = [
        (2016, 1, "X", 5.0, 2.0, 2.0, 9.0),
        (2016, 1, "Y", 100.0, 0.0, 100.0, 100.0),
    ]
    assert_rows_equal(country_metrics(spark, data_dir, str(tmp_path)), expected)
    single_sample_record = {
        "year": 2016,
        "month": 1,
        "country": "Y",
        "metrics": {"mean": 100, "stdev": 0, "min": 100, "max": 100},
    }
    assert single_sample_record in read_json_records(
        tmp_path / "temperature_country_metrics"
    )


def test_top_city_without_previous_rank_leaves_gap_in_ranking(spark, archive, tmp_path):
    data_dir = archive(city_attributes=SWING_CITY_ENTRIES, temperature=SWING_READINGS)
    ranking_df = seasonal_swing_ranking(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        ranking_df, [("X", "A", 1, 30.0, 3, 5.0), ("X", "C", 3, 20.0, 1, 20.0)]
    )
    expected_ranks = {
        "newRank": {"position": 1, "value": 30},
        "oldRank": {"position": 3, "value": 5},
    }
    assert {"country": "X", "city": "A", **expected_ranks} in read_json_records(
        tmp_path / "max_diff_countries"
    )


def test_swing_ranking_excludes_single_season_cities_and_breaks_ties_by_name(
    spark, archive
):
    data_dir = archive(city_attributes=SWING_CITY_ENTRIES, temperature=SWING_READINGS)
    means_df = season_means(
        WeatherData.from_tables(spark, data_dir).samples("temperature")
    )
    swapped_years_df = compare_ranks(
        means_df, SwingRule(old_year=2017, new_year=2016, top=9)
    ).drop("country")
    expected = [
        ("C", 1, 20.0, 3, 20.0),
        ("D", 2, 10.0, 4, 20.0),
        ("A", 3, 5.0, 1, 30.0),
        ("E", 4, 0.0, 5, 1.0),
    ]
    assert_rows_equal(swapped_years_df, expected)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write the same valid readings under ``normalized/`` and ``prejoined/``, each as Avro and CSV."""
    base_dir = tmp_path_factory.mktemp("inputs")
    prejoined_rows = [
        (time, "UTC", city, "X", float(value)) for time, city, value in SWING_READINGS
    ]
    data_dir = write_archive(
        base_dir / "archive",
        city_attributes=SWING_CITY_ENTRIES,
        weather_description=make_spring_descriptions("A"),
        joined_weather_description=[
            (time, "UTC", city, text)
            for time, city, text in make_spring_descriptions("A")
        ],
        **dict.fromkeys(MEASURES, SWING_READINGS),
        **{PREJOINED_PREFIX + measure: prejoined_rows for measure in MEASURES},
    )
    datasets_by_layout = {
        "normalized": [CITIES_DATASET, *READING_DATASETS],
        "prejoined": [PREJOINED_PREFIX + name for name in READING_DATASETS],
    }
    for layout, dataset_names in datasets_by_layout.items():
        for file_format in ("avro", "csv"):
            export_tables(
                spark, data_dir, dataset_names, f"{base_dir}/{layout}/", file_format
            )
    return base_dir


def test_results_match_across_formats_and_layouts(spark, inputs, tmp_path):
    results = []
    for layout in ("normalized", "prejoined"):
        for file_format in ("avro", "csv"):
            output_prefix = f"{tmp_path}/{layout}-{file_format}-"
            config = BatchConfig(
                f"{inputs}/{layout}/",
                output_prefix,
                file_format,
                need_join=layout == "normalized",
            )
            assert run_batch(spark, config) == list(OUTPUT_SCHEMAS)
            results.append(read_batch_outputs(spark, output_prefix))
    expected = collect_sorted_rows(results.pop())
    assert {row[0] for row in expected} == set(OUTPUT_SCHEMAS)
    for result_df in results:
        assert_rows_equal(result_df, expected)


def test_resume_skips_completed_queries_and_overwrites_partial_outputs(
    spark, inputs, tmp_path, capsys
):
    config = BatchConfig(f"{inputs}/normalized/", f"{tmp_path}/")
    run_batch(spark, config, only=["clear_cities", "humidity_country_metrics"])
    completed_files = sorted((tmp_path / "clear_cities").iterdir())
    (tmp_path / "max_diff_countries").mkdir()
    (tmp_path / "max_diff_countries" / "part-left-over").write_text(
        '{"city": "Stale"}\n'
    )

    main(
        [
            "--input-base-path",
            config.input_base_path,
            "--output-base-path",
            config.output_base_path,
            "--resume",
        ]
    )

    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/{name}" for name in list(OUTPUT_SCHEMAS)[1:]
    ]
    assert sorted((tmp_path / "clear_cities").iterdir()) == completed_files
    assert {
        record["city"] for record in read_json_records(tmp_path / "max_diff_countries")
    } == {"A", "C"}
    assert get_resume_config(spark, config).outputs == []


def test_malformed_row_fails_run_unless_dropped_and_unused_inputs_are_not_read(
    spark, tmp_path
):
    (tmp_path / "csv").mkdir()
    # The last line is intentionally malformed.
    lines = [
        "when,zone,city,sky",
        *[f"{time},UTC,A,{text}" for time, _, text in make_spring_descriptions("A")],
        "never,UTC,A,rain",
    ]
    (tmp_path / "csv" / "weather_description.csv").write_text("\n".join(lines))
    config = BatchConfig(
        input_base_path=f"{tmp_path}/",
        output_base_path=f"{tmp_path}/out/",
        input_format="csv",
        need_join=False,
        country_metrics_query_enabled=False,
        max_diff_countries_query_enabled=False,
    )
    assert run_batch(spark, replace(config, on_error="drop")) == ["clear_cities"]
    with pytest.raises(Exception, match="malformed field in .*never"):
        run_batch(spark, config)
    assert read_json_records(tmp_path / "out" / "clear_cities") == [
        {"year": 2016, "city": "A"}
    ]


def test_no_input_is_read_when_all_queries_are_disabled(spark):
    config = BatchConfig("missing/", "missing/", "avro", True, False, False, False)
    assert run_batch(spark, config) == []


def test_argument_parsing_and_config_validation():
    assert parse_arguments([]) == (BatchConfig(), False)
    parsed = parse_arguments(
        [
            "--input-format",
            "csv",
            "--need-join",
            "False",
            "--clear-cities-query-enabled",
            "false",
        ]
    )
    assert parsed == (
        BatchConfig(
            input_format="csv", need_join=False, clear_cities_query_enabled=False
        ),
        False,
    )
    with pytest.raises(SystemExit):
        parse_arguments(["--need-join", "maybe"])
    with pytest.raises(ValueError, match="json"):
        BatchConfig(input_format="json")
