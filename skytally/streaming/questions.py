"""Streaming versions of the three core queries, built from the same transformations as the batch jobs.

Each micro-batch is enriched and aggregated like a small archive, so its join with the city table adapts to
its own key skew. The partial aggregates are then merged into the stored aggregates that they affect.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.columns import union_by_name, union_with_label
from skytally.operators.statistics import merge_means, merge_stats
from skytally.plans.inputs import WeatherData
from skytally.plans.questions import swing
from skytally.plans.questions.clear_sky import (
    CLEAR_CITIES_DATASET,
    CLEAR_SPRING_RULE,
    ClearSkyRule,
    find_clear_seasons,
    daily_clear_samples,
)
from skytally.plans.questions.metrics import (
    COUNTRY_MONTH_KEYS,
    compute_monthly_stats_with_cities,
)
from skytally.plans.questions.swing import (
    CITY_SEASON_KEYS,
    MIDDAY_SWING_RULE,
    SWING_DATASET,
    SwingRule,
)
from skytally.sources.change_log import ChangeLog, cluster_by_hash
from skytally.sources.layouts import DESCRIPTIONS_DATASET, MEASURES
from skytally.sources.tables import BatchTable
from skytally.streaming.inbox import backfill
from skytally.streaming.jobs import StreamJob, create_foreach_batch_job
from skytally.workspace import checkpoint

_CITY_KEYS = ["country", "city"]
_CLEAR_DAYS_SCHEMA = "city string, day date, clear_samples bigint"
_MEANS_SCHEMA = (
    "country string, city string, year int, season int, samples bigint, mean double"
)
_RANKING_SCHEMA = "country string, city string, new_position int, new_value double, old_position int, old_value double"
_METRICS_SCHEMA = (
    "measure string, year int, month int, country string, "
    "samples bigint, mean double, stdev double, min double, max double"
)


def clear_cities_job(
    data: WeatherData, folder: str, rule: ClearSkyRule = CLEAR_SPRING_RULE
) -> StreamJob:
    """Emit each (year, city) once, in the micro-batch where its season first qualifies as clear.

    The state is a count per city and day. A micro-batch reads only its cities' counts and upserts those that change.
    """
    descriptions_df = data.readings(DESCRIPTIONS_DATASET, rule.needed_rows()).filter(
        F.col("value") == rule.condition
    )
    spark = descriptions_df.sparkSession
    city_day_keys = ["city", "day"]
    counts_table = ChangeLog(
        spark,
        folder + "clear_days",
        _CLEAR_DAYS_SCHEMA,
        cluster_by_hash("city"),
        replace_by=city_day_keys,
    )
    output_table = ChangeLog(
        spark,
        folder + CLEAR_CITIES_DATASET,
        "year int, city string",
        cluster_by_hash("city"),
    )

    def emit_clear_cities(batch_df: DataFrame, batch_id: int) -> None:
        cities = data.cities.narrowed_to(batch_df)
        delta_df = checkpoint(
            cities.place(batch_df, per_city=partial(daily_clear_samples, rule=rule))
        )
        combined_df = union_by_name(
            [
                counts_table.matching(delta_df, ["city"], before=batch_id),
                delta_df.withColumn("changed", F.lit(True)),
            ]
        )
        agg_exprs = F.sum("clear_samples").alias("clear_samples"), F.max(
            "changed"
        ).alias("changed")
        totals_df = checkpoint(combined_df.groupBy(*city_day_keys).agg(*agg_exprs))
        counts_table.write(batch_id, totals_df.filter("changed"))
        qualified_df = find_clear_seasons(
            totals_df.filter(F.col("clear_samples") >= rule.min_samples), rule
        )
        emitted_df = output_table.matching(delta_df, ["city"], before=batch_id)
        output_table.write(
            batch_id, qualified_df.join(emitted_df, ["year", "city"], "left_anti")
        )

    return create_foreach_batch_job(
        descriptions_df, folder, emit_clear_cities, output_table.read
    )


def country_metrics_job(data: WeatherData, folder: str) -> StreamJob:
    """Maintain monthly country statistics for all three measures in the ``country_metrics`` table."""
    readings_df = union_with_label("measure", data.measure_readings())
    metrics_table = BatchTable(
        readings_df.sparkSession, folder + "country_metrics", _METRICS_SCHEMA
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        delta_df = compute_monthly_stats_with_cities(
            batch_df, data.cities.narrowed_to(batch_df), also_by=["measure"]
        )
        metrics_table.write(
            batch_id,
            merge_stats(
                union_by_name([metrics_table.latest(before=batch_id), delta_df]),
                ["measure", *COUNTRY_MONTH_KEYS],
            ),
        )

    return create_foreach_batch_job(
        readings_df, folder, update_metrics, metrics_table.latest
    )


def swing_ranking_job(
    data: WeatherData, folder: str, rule: SwingRule = MIDDAY_SWING_RULE
) -> StreamJob:
    """Maintain seasonal means per city and replace the published ranking after every micro-batch.

    A country is re-ranked only if the micro-batch updates one of its top cities or produces a new one. Otherwise
    its top cities' old-year positions are just adjusted for the updated cities that moved above or below them.
    """
    readings_df = data.readings("temperature", rule.needed_rows())
    spark = readings_df.sparkSession
    means_table = ChangeLog(
        spark,
        folder + "season_means",
        _MEANS_SCHEMA,
        cluster_by_hash("country", "city"),
        replace_by=_CITY_KEYS,
    )
    top_cities_table, ranking_table = (
        BatchTable(spark, folder + name, _RANKING_SCHEMA)
        for name in ("leaders", SWING_DATASET)
    )

    def compute_old_swings(season_means_df: DataFrame, weight: int) -> DataFrame:
        swings_df = swing.filter_swings_by_year(
            swing.compute_yearly_swings(season_means_df), rule.old_year
        )
        return swings_df.withColumn("weight", F.lit(weight))

    def update_ranking(batch_df: DataFrame, batch_id: int) -> None:
        cities = data.cities.narrowed_to(batch_df)
        delta_df = checkpoint(
            cities.place(batch_df, per_city=partial(swing.season_means, rule=rule))
        )
        previous_means_df = means_table.matching(delta_df, _CITY_KEYS, before=batch_id)
        updated_means_df = checkpoint(
            merge_means(union_by_name([previous_means_df, delta_df]), CITY_SEASON_KEYS)
        )
        means_table.write(batch_id, updated_means_df)

        previous_top_df = top_cities_table.latest(before=batch_id)
        rerank_countries_df = checkpoint(
            _find_countries_to_rerank(
                previous_top_df, swing.compute_yearly_swings(updated_means_df), rule
            )
        )
        reranked_df = swing.rank_top_cities(
            swing.compute_yearly_swings(
                means_table.matching(rerank_countries_df, ["country"])
            ),
            rule,
        )
        retained_df = checkpoint(
            previous_top_df.join(rerank_countries_df, "country", "left_anti")
        )
        adjusted_df = swing.increment_old_positions(
            retained_df,
            union_by_name(
                [
                    compute_old_swings(previous_means_df, -1),
                    compute_old_swings(updated_means_df, 1),
                ]
            ),
        )
        top_cities_table.write(batch_id, union_by_name([reranked_df, adjusted_df]))
        ranking_table.write(
            batch_id, top_cities_table.latest().filter("old_value IS NOT NULL")
        )

    return create_foreach_batch_job(
        readings_df, folder, update_ranking, ranking_table.latest
    )


def _find_countries_to_rerank(
    top_cities_df: DataFrame, changed_swings_df: DataFrame, rule: SwingRule
) -> DataFrame:
    """Return the countries where a changed city ranks among the top cities by its previous or updated swing."""
    previous_swings_df = top_cities_df.select(
        *_CITY_KEYS,
        F.lit(rule.new_year).alias("year"),
        F.col("new_value").alias("swing")
    )
    candidates_df = swing.select_top_cities(
        union_by_name([previous_swings_df, changed_swings_df]), rule
    )
    return (
        candidates_df.join(changed_swings_df, _CITY_KEYS, "left_semi")
        .select("country")
        .distinct()
    )


def stream_clear_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each (year, city) once, as soon as its incoming descriptions meet the clear-spring rule."""
    return backfill(
        spark, data_dir, [DESCRIPTIONS_DATASET], clear_cities_job, output_dir
    )


def stream_country_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly country statistics for all three measures as readings arrive."""
    return backfill(spark, data_dir, MEASURES, country_metrics_job, output_dir)


def stream_swing_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each country's top three cities by seasonal midday swing as temperatures arrive."""
    return backfill(spark, data_dir, ["temperature"], swing_ranking_job, output_dir)
