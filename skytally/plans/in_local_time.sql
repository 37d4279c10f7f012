-- The relation zoned_rows, with the local time and calendar fields of its utc_time in its timezone.
SELECT * EXCLUDE (gmt), year(local_time)::INT AS year, month(local_time)::INT AS month, local_time::DATE AS day,
    CASE WHEN month(local_time) <= 4 THEN 1 WHEN month(local_time) BETWEEN 6 AND 9 THEN 2 ELSE 0 END AS season
FROM (
    SELECT *,
        regexp_extract(timezone, '^GMT([+-])([01]?\d|2[0-3])(?::([0-5]\d))?$', ['sign', 'hours', 'minutes']) AS gmt,
        CASE WHEN timezone IN (SELECT name FROM pg_timezone_names() WHERE name NOT LIKE 'SystemV/%')
            THEN timezone(timezone, timezone('UTC', utc_time))
            ELSE utc_time + to_minutes(
                if(gmt['sign'] = '-', -1, 1)
                * (coalesce(try_cast(gmt['hours'] AS INT), 0) * 60 + coalesce(try_cast(gmt['minutes'] AS INT), 0)))
        END AS local_time
    FROM zoned_rows
)
