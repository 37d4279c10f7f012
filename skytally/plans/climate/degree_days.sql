SELECT country, city, year, month, count(*)::INT AS days,
    sum(greatest(291.15::DOUBLE - (low + high) / 2, 0)) AS heating,
    sum(greatest((low + high) / 2 - 291.15::DOUBLE, 0)) AS cooling,
    (count(*) FILTER (low < 273.15::DOUBLE))::INT AS frost_days
FROM $plausible_days
GROUP BY ALL
