SELECT country, city, year,
    coalesce(abs(any_value(mean) FILTER (season = 1) - any_value(mean) FILTER (season = 2)), 0) AS swing
FROM $season_midday_means
GROUP BY ALL
