"""Meteorological constants and formulas."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FREEZING_POINT = 273.15

# Inclusive ranges of valid sensor readings, in kelvin, percent and hectopascals respectively.
PLAUSIBLE_RANGES = {
    "temperature": (180, 340),
    "humidity": (0, 100),
    "pressure": (850, 1100),
}

# The description that the feeds use for a cloudless sky.
CLEAR_SKY = "sky is clear"

# The months of season 1 and of season 2.
SEASONS = ((1, 2, 3, 4), (6, 7, 8, 9))

# The coefficients of the Magnus formula over water.
_MAGNUS_SLOPE, _MAGNUS_CELSIUS = 17.62, 243.12


def is_plausible(measure: str, value_col: str = "value") -> Column:
    """Return whether the column is within the valid sensor range for the measure."""
    return F.col(value_col).between(*PLAUSIBLE_RANGES[measure])


def season(month: Column, seasons: Sequence[Sequence[int]] = SEASONS) -> Column:
    """Return the 1-based index of the season containing the month (1-12), or 0 if there is none."""
    season_by_month = {
        month_num: index
        for index, months in enumerate(seasons, 1)
        for month_num in months
    }
    return F.element_at(
        F.lit([season_by_month.get(month_num, 0) for month_num in range(1, 13)]), month
    )


def dew_point(kelvin: Column, humidity: Column) -> Column:
    """Compute the dew point in kelvin from a temperature and a relative humidity above 0 percent."""
    celsius = kelvin - FREEZING_POINT
    gamma = F.log(humidity / 100) + _MAGNUS_SLOPE * celsius / (
        _MAGNUS_CELSIUS + celsius
    )
    return FREEZING_POINT + _MAGNUS_CELSIUS * gamma / (_MAGNUS_SLOPE - gamma)


def year_angle(date: Column) -> Column:
    """Return a date's phase in the annual cycle, in radians since 1 January 2016."""
    return F.datediff(date, F.expr("DATE '2016-01-01'")) * (2 * math.pi / 365.25)
