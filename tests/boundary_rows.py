"""Synthetic readings that fall exactly on the thresholds of the core queries."""

# Midday temperatures for January and July 2016, then January and July 2017.
SWING_CITIES = {
    "A": (270, 275, 270, 300),
    "B": (None, None, 270, 295),
    "C": (290, 270, 270, 290),
    "D": (270, 280, 270, 290),
    "E": (270, None, 270, 271),
}
SWING_TIMES = [
    "2016-01-15 12:00:00",
    "2016-07-15 15:59:59",
    "2017-01-15 12:00:00",
    "2017-07-15 15:59:59",
]
IGNORED_TIMES = [
    "2017-07-15 11:59:59",
    "2017-07-15 16:00:00",
    "2017-05-15 12:00:00",
    "2017-10-15 12:00:00",
    "2015-07-15 12:00:00",
]
SWING_READINGS = [
    *[
        (time, city, str(value))
        for city, temperatures in SWING_CITIES.items()
        for time, value in zip(SWING_TIMES, temperatures)
        if value
    ],
    *[(time, "E", "999") for time in IGNORED_TIMES],
]
SWING_CITY_ENTRIES = [(city, "X", "UTC") for city in SWING_CITIES]


def make_spring_descriptions(
    city, months=(3, 4, 5), hours=range(20), text="sky is clear"
):
    """Build description rows. The defaults exactly meet the clear-spring thresholds in UTC."""
    days = [f"2016-{month:02d}-{day:02d}" for month in months for day in range(1, 16)]
    return [(f"{day} {hour:02d}:00:00", city, text) for day in days for hour in hours]
