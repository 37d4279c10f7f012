"""Answer the three standing weather questions from Avro or CSV files."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skytally.operators.cleaning import ERROR_POLICIES
from skytally.plans.questions.batch import BatchConfig, run_batch, get_resume_config
from skytally.sources.datasets import FORMATS

_BOOLEAN_FLAGS = {
    "--need-join": "true: join the readings to the city table; false: they carry their own zone and country",
    "--clear-cities-query-enabled": "write clear_cities",
    "--country-metrics-query-enabled": "write the country metrics of humidity, pressure and temperature",
    "--max-diff-countries-query-enabled": "write max_diff_countries",
    "--csv-multiline": "allow line breaks in quoted CSV fields; each file is then read by one task",
}


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise argparse.ArgumentTypeError(f"expected true or false, not {text!r}")
    return text.lower() == "true"


def parse_arguments(argv: Sequence[str] | None = None) -> tuple[BatchConfig, bool]:
    """Parse command-line arguments into a batch config and a flag for resuming an interrupted run."""
    parser = argparse.ArgumentParser(
        prog="skytally", description=__doc__, argument_default=argparse.SUPPRESS
    )
    parser.add_argument(
        "--input-base-path",
        metavar="PREFIX",
        help="inputs lie at PREFIX{format}/{name}.{format}",
    )
    parser.add_argument(
        "--output-base-path", metavar="PREFIX", help="each result goes to PREFIX{name}"
    )
    parser.add_argument("--input-format", choices=FORMATS)
    parser.add_argument(
        "--on-error",
        choices=ERROR_POLICIES,
        help="what a null, empty or malformed field does",
    )
    for flag, help_text in _BOOLEAN_FLAGS.items():
        parser.add_argument(
            flag, type=_parse_bool, metavar="{true,false}", help=help_text
        )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the questions whose results are complete",
    )
    options = vars(parser.parse_args(argv))
    resume = options.pop("resume", False)
    return BatchConfig(**options), resume


def main(argv: Sequence[str] | None = None) -> None:
    """Run the batch application and print the path of each dataset that it wrote."""
    config, resume = parse_arguments(argv)
    spark = SparkSession.builder.appName("skytally").getOrCreate()
    for name in run_batch(
        spark, get_resume_config(spark, config) if resume else config
    ):
        print(config.output_base_path + name)


if __name__ == "__main__":
    main()
