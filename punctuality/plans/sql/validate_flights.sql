-- Rows breaking each feed rule.
WITH f AS (
    SELECT *, upper(trim(carrier)) AS c2, upper(trim(origin)) AS o3, upper(trim(dest)) AS d3,
           try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS flight_date
    FROM flights
)
SELECT 'missing_delay' AS rule,
       count(*) FILTER (WHERE dep_delay IS NULL OR isnan(dep_delay)
                          OR arr_delay IS NULL OR isnan(arr_delay)) AS failed_rows FROM f
UNION ALL
SELECT 'bad_date', count(*) FILTER (WHERE day IS NULL OR flight_date IS NULL) FROM f
UNION ALL
SELECT 'bad_clock', count(*) FILTER (
    WHERE (dep_time IS NOT NULL AND NOT (dep_time BETWEEN 1 AND 2400 AND dep_time % 100 < 60))
       OR (arr_time IS NOT NULL AND NOT (arr_time BETWEEN 1 AND 2400 AND arr_time % 100 < 60))) FROM f
UNION ALL
SELECT 'delay_range', count(*) FILTER (
    WHERE (dep_delay IS NOT NULL AND NOT isnan(dep_delay) AND (dep_delay < -120 OR dep_delay > 2000))
       OR (arr_delay IS NOT NULL AND NOT isnan(arr_delay) AND (arr_delay < -120 OR arr_delay > 2000))) FROM f
UNION ALL
SELECT 'bad_code', count(*) FILTER (
    WHERE NOT coalesce(regexp_full_match(c2, '[A-Z0-9]{2}'), false)
       OR NOT coalesce(regexp_full_match(o3, '[A-Z]{3}'), false)
       OR NOT coalesce(regexp_full_match(d3, '[A-Z]{3}'), false)) FROM f
