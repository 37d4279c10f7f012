"""Predicates on the raw ``datetime`` string that prune rows before they are parsed, joined or even read.

Local time differs from UTC by less than a day, so a row can belong to a local month only if its ``datetime`` is
between the last days of the previous month and the first day of the next. The predicates are conservative and
may keep extra rows; the exact filter on local time is still applied afterwards.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many disjoint month ranges, a single predicate covering all of them is cheaper.
_MAX_PUSHDOWN_RANGES = 24

# Years for which calendar-month filters are pushed down to skip row groups. Each year adds a range to the filter.
_PUSHDOWN_YEARS = range(2012, 2032)


def month_pruning_filter(epoch_months: Collection[int]) -> Column:
    """Build a predicate for rows that may fall in the given local months, specified as ``epoch_month`` indices.

    It uses only range comparisons, so a Parquet scan can skip row groups outside those ranges.
    """
    month_ranges = _consecutive_ranges(epoch_months)
    if len(month_ranges) > _MAX_PUSHDOWN_RANGES:
        month_ranges = [(min(epoch_months), max(epoch_months))]
    return _month_range_filter(month_ranges)


def calendar_month_pruning_filter(months: Collection[int]) -> Column:
    """Build a predicate for rows that may fall in the given local calendar months (1-12) of any year.

    Substring predicates cannot be pushed down, so for recent years the condition is also expressed as ranges.
    """
    # Months 0 and 13 represent the previous December and the following January.
    wrapped_months = [month for month in range(14) if (month - 1) % 12 + 1 in months]
    ranges = [
        (f"{first - 1:02d}-28", f"{last + 1:02d}-01")
        for first, last in _consecutive_ranges(wrapped_months)
    ]
    recent_ranges = _consecutive_ranges(
        [year * 12 + month - 1 for year in _PUSHDOWN_YEARS for month in months]
    )
    other_years = [
        (12, _PUSHDOWN_YEARS.start * 12 - 1),
        (_PUSHDOWN_YEARS.stop * 12, 10_000 * 12),
    ]
    return _in_any_range("substring(datetime, 6, 5)", ranges) & _month_range_filter(
        recent_ranges + other_years
    )


def _month_range_filter(ranges: Iterable[tuple[int, int]]) -> Column:
    def format_month(month_index: int) -> str:
        year, month = divmod(month_index, 12)
        return f"{year:04d}-{month + 1:02d}" if year <= 9999 else "9999-13"

    return _in_any_range(
        "datetime",
        [
            (f"{format_month(first - 1)}-28", f"{format_month(last + 1)}-02")
            for first, last in ranges
        ],
    )


def _consecutive_ranges(values: Collection[int]) -> list[tuple[int, int]]:
    """Collapse consecutive integers into inclusive ``(start, end)`` ranges."""
    unique_values = set(values)
    starts = sorted(value for value in unique_values if value - 1 not in unique_values)
    ends = sorted(value for value in unique_values if value + 1 not in unique_values)
    return list(zip(starts, ends))


def _in_any_range(sql_expr: str, ranges: Iterable[tuple[str, str]]) -> Column:
    return F.expr(
        " OR ".join(
            f"{sql_expr} >= '{low}' AND {sql_expr} <= '{high}'" for low, high in ranges
        )
        or "false"
    )
