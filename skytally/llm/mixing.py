"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, its expected number of copies. Among all rates that meet every source's target,
entropy balancing picks those closest in relative entropy to sampling each document exactly once. The dual problem
is convex, with one Lagrange multiplier per source, and gives each document the rate ``exp(multiplier * size)``,
capped at the maximum number of copies. Sources are therefore adjusted mostly through their long documents, so
that as few documents as possible are dropped or duplicated.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.batches import iter_utf8_bytes
from skytally.llm.lottery import draw, assign_random_ranks
from skytally.llm.rows import unwrap_row, wrap_row
from skytally.operators.skew import lookup_join
from skytally.workspace import materialize_to_parquet

# A mixture lists its sources explicitly. This limit keeps per-source tables small enough to broadcast.
MAX_SOURCES = 100_000

_CELL_KEY = ["stratum", "size"]
_MAX_NEWTON_STEPS = 60
_TOLERANCE = 1e-4

# Sentinel multipliers that give every document a rate of 0 and the maximum rate, respectively.
_NONE, _ALL = -1000.0, 50.0

_WORD_MASK_TABLE = bytes(
    ord(" " if bytes([byte]).isspace() else "w") for byte in range(256)
)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.arrow_udf(_count_words, "long")(text)


def list_sources(docs: DataFrame) -> list[str | None]:
    """Return the distinct ``source`` values sorted by code point, nulls last. Raise if there are more than ``MAX_SOURCES``."""
    source_rows = (
        docs.select("source")
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(f"A mix has at most {MAX_SOURCES} sources. Group them first.")
    return [row.source for row in source_rows]


def allocate_budget(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_copies: int
) -> list[float]:
    """Split ``total`` by weight, capping each source at ``max_copies`` times its size and redistributing the excess."""
    targets = [0.0] * len(sizes)
    remaining_budget = Fraction(total)
    remaining_weight = sum(map(Fraction, weights))
    weighted_sources = [source for source, weight in enumerate(weights) if weight]
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / Fraction(weights[source])
    ):
        weight = Fraction(weights[source])
        target = min(
            remaining_budget * weight / remaining_weight, max_copies * sizes[source]
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - weight
    return targets


def balance_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    size: Column | None = None,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, ``rate`` and ``copies``, and its source's ``source_size`` and ``target``.

    ``budget`` times the total size is allocated across sources according to ``weights``. ``size`` is an
    integer column that defaults to the word count of ``text``. ``copies`` is the rate rounded up or down to
    bring each source as close to its target as its shorter documents allow. Ties between documents with the
    same source and size are broken by a hash of ``seed`` and ``doc_id``, so results are deterministic.

    Null is a valid source. Sources missing from ``weights`` are grouped into one source with weight 0. Null
    and empty texts have size 0 and get no copies; long texts are never split or truncated. Duplicate rows and
    rows with a null id are counted individually. Other columns pass through unless their names collide with
    the output columns. Empty input gives empty output.
    """
    output_cols = ["size", "source_size", "target", "rate", "copies"]
    return unwrap_row(
        _compute_sampling_plan(docs, weights, size, budget, max_copies, seed),
        **{name: F.col(name) for name in output_cols},
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    size: Column | None = None,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, repeated according to the ``copies`` computed by :func:`balance_sources`."""
    sampling_plan = _compute_sampling_plan(
        docs, weights, size, budget, max_copies, seed
    )
    return unwrap_row(
        sampling_plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _compute_sampling_plan(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    size: Column | None,
    budget: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    if (
        len(weights) > MAX_SOURCES
        or min([budget, max_copies - 1, *weights.values()]) < 0
    ):
        raise ValueError(
            f"Give at most {MAX_SOURCES} weights, no negative weight or budget, and at least one copy."
        )
    spark = docs.sparkSession
    size = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    random_key = draw(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.to_json(F.struct("*")))
    )
    stratum_lookup = _build_stratum_lookup(
        spark, name=pa.array(list(weights), pa.string())
    )
    rows = wrap_row(docs, size=size, draw=random_key).join(
        stratum_lookup, F.col("row.source").eqNullSafe(F.col("name")), "left"
    )
    rows = rows.select(
        "row",
        "size",
        "draw",
        F.coalesce("stratum", F.lit(len(weights))).alias("stratum"),
    )

    # Documents with the same source and size share a rate, so the solver scans these aggregated cells, not the corpus.
    key_draws = materialize_to_parquet(rows.drop("row"), "mix-census")
    cells = materialize_to_parquet(key_draws.groupBy(*_CELL_KEY).count(), "mix-cells")
    (sizes,) = _sum_by_stratum(cells, len(weights) + 1, F.col("count") * F.col("size"))
    targets = np.array(
        allocate_budget(
            sizes.astype(int).tolist(),
            [*weights.values(), 0],
            budget * sizes.sum(),
            max_copies,
        )
    )
    multipliers = _solve_dual(cells, sizes, targets, max_copies)
    source_params = _build_stratum_lookup(
        spark,
        source_size=sizes.astype(np.int64),
        target=targets,
        multiplier=multipliers,
    )

    cell_rates = cells.join(source_params, "stratum").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    round_ups = cell_rates.groupBy("stratum").applyInArrow(
        _round_source_rates, "stratum long, size long, raised long"
    )
    ranked = lookup_join(
        assign_random_ranks(rows, _CELL_KEY, key_draws, cells),
        materialize_to_parquet(round_ups, "mix-rounding"),
        _CELL_KEY,
        "left",
    )
    copies = F.floor("rate").cast("int") + (F.col("number") < F.col("raised")).cast(
        "int"
    )
    return (
        ranked.join(source_params, "stratum")
        .withColumn("rate", _sampling_rate(max_copies))
        .withColumn("copies", copies)
    )


def _sampling_rate(max_copies: int) -> Column:
    uncapped_rate = F.exp(F.least(F.col("multiplier") * F.col("size"), F.lit(_ALL)))
    return F.when(
        F.col("size") > 0, F.least(uncapped_rate, F.lit(float(max_copies)))
    ).otherwise(0.0)


def _solve_dual(
    cells: DataFrame, sizes: np.ndarray, targets: np.ndarray, max_copies: int
) -> np.ndarray:
    """Solve for each source's multiplier. Each Newton step aggregates the gradient and diagonal Hessian on the cluster.

    Steps are taken on the log of a source's expected sampled size, which is nearly linear in its multiplier.
    A step that leaves the interval bracketing the solution falls back to bisection.
    """
    unsolved = (targets > 0) & (targets < max_copies * sizes)
    multipliers = np.where(unsolved, 0.0, np.where(targets > 0, _ALL, _NONE))
    low = np.full(len(sizes), _NONE)
    high = np.full(len(sizes), math.log(max_copies))
    rate = _sampling_rate(max_copies)
    expected_size = F.col("count") * F.col("size") * rate
    curvature = F.when(
        F.col("multiplier") * F.col("size") <= math.log(max_copies),
        expected_size * F.col("size"),
    )
    for _ in range(_MAX_NEWTON_STEPS):
        with_multipliers = cells.join(
            _build_stratum_lookup(cells.sparkSession, multiplier=multipliers), "stratum"
        )
        totals, hessian = _sum_by_stratum(
            with_multipliers, len(sizes), expected_size, curvature
        )
        unsolved &= np.abs(totals - targets) > _TOLERANCE * targets
        if not unsolved.any():
            return multipliers
        low = np.where(totals < targets, multipliers, low)
        high = np.where(totals > targets, multipliers, high)
        with np.errstate(all="ignore"):
            proposed = multipliers + np.log(targets / totals) * totals / hessian
        multipliers[unsolved] = np.where(
            (low < proposed) & (proposed < high), proposed, (low + high) / 2
        )[unsolved]
    raise RuntimeError(
        f"The mix did not reach its targets in {_MAX_NEWTON_STEPS} steps."
    )


def _round_source_rates(cells: pa.Table) -> pa.Table:
    """Compute how many documents of each size have their rate rounded up. A source has one cell per distinct size.

    Sizes are processed in descending order, carrying the rounding error forward to the smaller sizes.
    """
    cells = cells.sort_by([("size", "descending")])
    sizes, counts, rates = (
        cells[name].to_numpy() for name in ("size", "count", "rate")
    )
    roundable_counts = counts * (rates % 1 > 0)
    expected_remaining, max_remaining = (
        np.cumsum(amounts[::-1])[::-1] - amounts
        for amounts in (sizes * counts * (rates % 1), sizes * roundable_counts)
    )
    shortfall = cells["target"][0].as_py() - float(
        (sizes * counts * np.floor(rates)).sum()
    )
    round_up_counts = np.zeros(len(sizes), np.int64)
    for cell in np.flatnonzero(roundable_counts):
        ideal = np.clip(
            (shortfall - expected_remaining[cell]) / sizes[cell],
            0,
            roundable_counts[cell],
        )
        candidates = np.array([np.floor(ideal), np.ceil(ideal)])
        residuals = shortfall - candidates * sizes[cell]
        unrecoverable_error = np.abs(
            residuals - np.clip(residuals, 0, max_remaining[cell])
        )
        best = np.lexsort((np.abs(candidates - ideal), unrecoverable_error))[0]
        round_up_counts[cell], shortfall = candidates[best], residuals[best]
    return cells.select(_CELL_KEY).append_column("raised", pa.array(round_up_counts))


def _build_stratum_lookup(
    spark: SparkSession, **columns: np.ndarray | pa.Array
) -> DataFrame:
    """Build a broadcast lookup table with one row per source, with ``stratum`` numbered in the order of the weights."""
    table = pa.table(columns)
    return F.broadcast(
        spark.createDataFrame(
            table.append_column("stratum", pa.array(np.arange(table.num_rows)))
        )
    )


def _sum_by_stratum(
    cells: DataFrame, num_strata: int, *value_cols: Column
) -> np.ndarray:
    sums = np.zeros((len(value_cols), num_strata))
    for stratum, *values in (
        cells.groupBy("stratum").agg(*map(F.sum, value_cols)).collect()
    ):
        sums[:, stratum] = [value or 0 for value in values]
    return sums


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            (b" " + text).translate(_WORD_MASK_TABLE).count(b" w")
            for text in iter_utf8_bytes(texts)
        ],
        pa.int64(),
    )
