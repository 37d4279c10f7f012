WITH hours AS (
    SELECT layout, city, date_trunc('hour', utc_time) AS utc_hour, avg(value) AS mean
    FROM sound_rows
    WHERE dataset = 'temperature' AND (layout = 'normalized' OR timezone <> '' AND country <> '')
    GROUP BY ALL
)
SELECT city, count(a.mean + b.mean) AS shared_hours,
    count(*) FILTER (b.mean IS NULL) AS normalized_only, count(*) FILTER (a.mean IS NULL) AS prejoined_only,
    avg(b.mean - a.mean) AS bias, avg(abs(b.mean - a.mean)) AS mean_abs_diff
FROM (SELECT * FROM hours WHERE layout = 'normalized') AS a
FULL JOIN (SELECT * FROM hours WHERE layout = 'prejoined') AS b USING (city, utc_hour)
GROUP BY city
