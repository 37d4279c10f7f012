SELECT dataset, year, month, country, city, mean, stdev, min, max, new_position, new_value, old_position, old_value
FROM (
    SELECT 'clear_cities' AS dataset, * FROM $clear_cities
    UNION ALL BY NAME SELECT measure || '_country_metrics' AS dataset, * FROM $country_metrics_all_measures
    UNION ALL BY NAME SELECT 'max_diff_countries' AS dataset, * FROM $seasonal_swing_ranking
)
