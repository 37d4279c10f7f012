"""Test which rows the ingest and validation jobs quarantine, and where. The malformed rows are synthetic."""

from skytally.plans.ingest.deliveries import convert_csv_to_avro, scan_csv
from skytally.plans.quality.validation import validate_readings
from skytally.sources.datasets import read_dataset
from tests.support import assert_rows_equal

TIME = "2016-01-01 08:00:00"
HEADER = "datetime,city,value"
SHORT_LINES = ["", f"{TIME},A,,", f"{TIME};A;1"]
FILES = {
    "a.csv": [HEADER, f"{TIME},A,280,ignored", *SHORT_LINES, HEADER],
    "b.csv": [f'{TIME},"B", 281 ', HEADER.title(), f"{TIME},,282"],
}
CSV_LINES = [
    (file, line_number, "temperature", line)
    for file in FILES
    for line_number, line in enumerate(FILES[file], 1)
]


def test_csv_scan_quarantines_lines_with_too_few_fields(spark, archive, tmp_path):
    scanned_df = scan_csv(spark, archive(csv_lines=CSV_LINES), str(tmp_path)).drop(
        "dataset"
    )
    assert_rows_equal(
        scanned_df,
        [
            (TIME, "A", "280"),
            (TIME, '"B"', " 281 "),
            ("Datetime", "City", "Value"),
            (TIME, "", "282"),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")),
        [("temperature", line) for line in SHORT_LINES],
    )


def test_avro_conversion_preserves_valid_lines_and_quarantines_invalid_lines(
    spark, archive, tmp_path
):
    convert_csv_to_avro(spark, archive(csv_lines=CSV_LINES), str(tmp_path))
    loaded_df = read_dataset(spark, f"{tmp_path}/", "temperature", "avro")
    assert_rows_equal(loaded_df, [(TIME, "A", "280"), (TIME, '"B"', " 281 ")])
    incomplete_rows = [
        (line, "missing_field") for line in [*SHORT_LINES, f"{TIME},,282"]
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / "temperature"))
    assert_rows_equal(
        quarantine_df.drop("dataset"),
        [*incomplete_rows, (HEADER.title(), "bad_datetime")],
    )


def test_validation_writes_every_row_once_and_unchanged(spark, archive, tmp_path):
    rejected_rows = {
        "missing_field": (None, "B", ""),
        "bad_number": (TIME, "B", "n/a"),
        "unknown_city": (TIME, "B", "1"),
    }
    data_dir = archive(
        city_attributes=[("A", "X", "UTC"), ("A", "Y", "UTC"), ("B", "", "UTC")],
        pressure=[(TIME, "A", " 1 "), *rejected_rows.values()],
    )
    validate_readings(spark, data_dir, str(tmp_path))
    accepted_df = spark.read.parquet(
        str(tmp_path / "validated" / "outcome=accepted" / "dataset=pressure")
    )
    assert_rows_equal(accepted_df, [(TIME, "A", " 1 ", "accepted")])
    quarantine_df = spark.read.parquet(
        str(tmp_path / "validated" / "outcome=quarantine")
    )
    assert_rows_equal(
        quarantine_df,
        [(*row, status, "pressure") for status, row in rejected_rows.items()],
    )


def test_carriage_returns_and_byte_order_marks_are_treated_as_data(
    spark, archive, tmp_path
):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    files = {
        "a.csv": [HEADER, f"{TIME},A\rB,280", f"{TIME},A,281\r"],
        "b.csv": [bom + HEADER, bom + HEADER],
        "c.csv": [f"{bom}{TIME},A,282"],
    }
    lines = [
        (file, line_number, "temperature", line)
        for file in files
        for line_number, line in enumerate(files[file], 1)
    ]
    data_dir = archive(csv_lines=lines)
    expected = [(TIME, "A\rB", "280"), (TIME, "A", "281\r"), (bom + TIME, "A", "282")]
    assert_rows_equal(
        scan_csv(spark, data_dir).drop("dataset"),
        expected + [(bom + "datetime", "city", "value")] * 2,
    )
    convert_csv_to_avro(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        read_dataset(spark, f"{tmp_path}/", "temperature", "avro"), expected[:1]
    )
