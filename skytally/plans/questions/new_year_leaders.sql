SELECT *, (row_number() OVER (PARTITION BY country ORDER BY swing DESC, city))::INT AS position
FROM $new_year_swings
QUALIFY position <= 3
