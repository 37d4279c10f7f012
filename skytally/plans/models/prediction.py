"""Predictive models with a time-based train/test split.

Each model is trained only on labels before a cutoff date, then saved and reloaded for prediction, as in a
separate scoring run. Windows cover at most one city's hourly or daily rows, so partition sizes are bounded.

If there are no training examples before the cutoff, a constant baseline is saved and used instead, as a JSON
record ``{"baseline": value}``: no temperature change, a clear-sky probability of 0.5, or a humidity of 50%.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clock import hour_start
from skytally.functions.weather import (
    CLEAR_SKY,
    PLAUSIBLE_RANGES,
    is_plausible,
    year_angle,
)
from skytally.operators.partitioning import spread
from skytally.plans.hourly import hourly_means
from skytally.plans.inputs import WeatherData
from skytally.plans.models.cycles import daily_means
from skytally.sources.filesystem import publishing
from skytally.sources.json_lines import read_json_lines, write_json_lines
from skytally.sources.layouts import DESCRIPTIONS_DATASET
from skytally.workspace import resolve_output_folder, materialize_to_parquet

CUTOFF = "2017-01-01"

# Lengths of the trailing averages that the forecast compares with the previous day's mean.
_LOOKBACK_DAYS = (7, 21, 60)

# Descriptions are free text, so they are hashed into a fixed number of features.
_DESCRIPTION_FEATURES = 512


def forecast_next_day(
    daily_df: DataFrame, model_path: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Forecast daily means from the cutoff on, using only earlier days. Requires a mean for the previous day.

    A linear model predicts the day-over-day change from mean reversion towards the trailing averages
    and a seasonal drift. Without training data, it forecasts no change.
    """
    city_window = Window.partitionBy("city").orderBy(F.unix_date("day"))

    def trailing_mean(num_days: int) -> Column:
        return F.avg("mean").over(city_window.rangeBetween(-num_days, -1))

    previous = F.col("previous")
    angle = year_angle(F.col("day"))
    features = {
        f"pull_{num_days}": trailing_mean(num_days) - previous
        for num_days in _LOOKBACK_DAYS
    }
    features |= {"cos": F.cos(angle), "sin": F.sin(angle)}
    examples = (
        daily_df.withColumn("previous", trailing_mean(1))
        .withColumns({**features, "label": F.col("mean") - previous})
        .filter("previous IS NOT NULL")
    )
    scored = _train_and_predict(
        examples,
        list(features),
        "day",
        cutoff,
        _build_ridge_regression(),
        model_path,
        baseline=0.0,
    )
    return scored.selectExpr(
        "city", "day", "mean AS actual", "previous", "previous + estimate AS predicted"
    )


def classify_clear_hours(
    measures: Mapping[str, DataFrame],
    descriptions: DataFrame,
    model_path: str,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Predict the ``probability`` of a clear sky for each hour from the cutoff on that has all measures.

    ``is_clear`` is true if most of the hour's descriptions report a clear sky. The logistic regression uses each
    measure's city mean and the hour's deviation from it; implausible values get a deviation of zero.
    """
    clear_flags = descriptions.withColumn(
        "value", (F.col("value") == CLEAR_SKY).cast("double")
    )
    hourly_df = spread(
        hourly_means({**measures, "clear_share": clear_flags}).dropna(
            subset=list(measures)
        ),
        "city",
    )
    features = {}
    for name in measures:
        features[f"usual_{name}"], features[f"unusual_{name}"] = (
            _group_mean_and_deviation(name, "city")
        )
    is_clear = F.col("clear_share") > 0.5
    examples = hourly_df.withColumns(
        {
            **features,
            "hour_start": hour_start(F.col("hour")),
            "is_clear": is_clear,
            "label": is_clear.cast("double"),
        }
    ).drop("hour", "readings", "clear_share", *measures)
    estimator = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4)
    scored = _train_and_predict(
        examples,
        list(features),
        "hour_start",
        cutoff,
        estimator,
        model_path,
        baseline=0.5,
    )
    return scored.selectExpr(
        "city", "hour_start", "is_clear", "estimate AS probability"
    )


def estimate_humidity(
    temperatures: DataFrame,
    descriptions: DataFrame,
    humidities: DataFrame,
    model_path: str,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Return the ``predicted`` humidity for each hour from the cutoff on that has a temperature and a description.

    The linear model uses the description, the city's share of clear hours and mean temperature, and the hour's
    deviation from the city and daily means. No feature uses humidity, so it also covers cities that never report it.
    """
    series = {
        "temperature": temperatures,
        "humidity": humidities.filter(is_plausible("humidity")),
    }
    hourly_df = spread(
        hourly_means(series, descriptions).dropna(
            subset=["temperature", "description"]
        ),
        "city",
    )
    is_clear = (F.col("description") == CLEAR_SKY).cast("double")
    features = {"clear_share": F.avg(is_clear).over(Window.partitionBy("city"))}
    features["usual"], features["unusual"] = _group_mean_and_deviation(
        "temperature", "city"
    )
    _, features["within_day"] = _group_mean_and_deviation(
        "temperature", "city", F.floor(F.col("hour") / 24)
    )
    examples = hourly_df.withColumns(
        {**features, "hour_start": hour_start(F.col("hour"))}
    ).select(
        "city", "hour_start", "description", *features, F.col("humidity").alias("label")
    )
    low, high = PLAUSIBLE_RANGES["humidity"]
    feature_cols = [*features, "description"]
    scored = _train_and_predict(
        examples,
        feature_cols,
        "hour_start",
        cutoff,
        _build_ridge_regression(),
        model_path,
        baseline=(low + high) / 2,
    )
    predicted = F.greatest(F.lit(low), F.least(F.lit(high), "estimate"))
    return scored.select(
        "city",
        "hour_start",
        F.col("label").alias("humidity"),
        predicted.alias("predicted"),
    )


def _build_ridge_regression() -> LinearRegression:
    """Build a ridge regression with the normal-equation solver, which needs only one pass over the data."""
    return LinearRegression(solver="normal", regParam=0.01)


def _group_mean_and_deviation(
    measure: str, *group_cols: Column | str
) -> tuple[Column, Column]:
    """Return the group mean of a measure's plausible values and each row's deviation from it. Neither is ever null."""
    value = F.when(is_plausible(measure, measure), F.col(measure))
    group_mean = F.avg(value).over(Window.partitionBy(*group_cols))
    return F.coalesce(
        group_mean, F.lit(sum(PLAUSIBLE_RANGES[measure]) / 2)
    ), F.zeroifnull(value - group_mean)


def _train_and_predict(
    examples: DataFrame,
    feature_cols: Sequence[str],
    time_col: str,
    cutoff: str,
    estimator: Estimator,
    model_path: str,
    baseline: float,
) -> DataFrame:
    """Train on examples before the cutoff and return those from the cutoff on with an ``estimate`` of ``label``."""
    examples = _assemble_features(
        materialize_to_parquet(examples, "examples"), feature_cols
    )
    is_before_cutoff = F.col(time_col) < F.lit(cutoff).cast(
        examples.schema[time_col].dataType
    )
    train_df = examples.filter(is_before_cutoff & F.isnotnull("label"))
    test_df = examples.filter(~is_before_cutoff)
    spark = examples.sparkSession
    if train_df.isEmpty():
        write_json_lines(
            spark.range(1).select(F.lit(baseline).alias("baseline")), model_path
        )
        return test_df.withColumn(
            "estimate",
            F.lit(read_json_lines(spark, model_path, "baseline double").first()[0]),
        )
    model = estimator.fit(train_df.select("features", "label"))
    with publishing(spark, model_path) as staging_path:
        model.save(staging_path)
    scored = type(model).load(model_path).transform(test_df)
    is_classifier = "probability" in scored.columns
    return scored.withColumn(
        "estimate",
        vector_to_array("probability")[1] if is_classifier else F.col("prediction"),
    )


def _assemble_features(examples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    string_cols = [
        name
        for name, dtype in examples.dtypes
        if name in feature_cols and dtype == "string"
    ]
    input_cols = [name for name in feature_cols if name not in string_cols]
    if string_cols:
        hasher = FeatureHasher(
            numFeatures=_DESCRIPTION_FEATURES, inputCols=string_cols, outputCol="hashed"
        )
        examples, input_cols = hasher.transform(examples), [*input_cols, "hashed"]
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        examples
    )


def next_day_temperature_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to forecast each city's next-day mean temperature, and score the days from 2017 on."""
    daily_df = daily_means(
        WeatherData.from_tables(spark, data_dir).plausible_readings("temperature")
    )
    return forecast_next_day(
        daily_df,
        resolve_output_folder(spark, output_dir, "models") + "next_day_temperature",
    )


def clear_sky_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a clear-sky classifier on the three measures, and score the hours from 2017 on, labelled or not."""
    data = WeatherData.from_tables(spark, data_dir)
    model_path = resolve_output_folder(spark, output_dir, "models") + "clear_sky"
    return classify_clear_hours(
        data.measure_readings(), data.readings(DESCRIPTIONS_DATASET), model_path
    )


def impute_humidity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to estimate humidity from the other readings, for imputing missing values from 2017 on."""
    data = WeatherData.from_tables(spark, data_dir)
    model_path = resolve_output_folder(spark, output_dir, "models") + "humidity"
    return estimate_humidity(
        *map(data.readings, ("temperature", DESCRIPTIONS_DATASET, "humidity")),
        model_path,
    )
