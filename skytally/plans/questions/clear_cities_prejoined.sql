WITH samples AS (SELECT * FROM prejoined_samples)
SELECT * FROM $clear_cities
