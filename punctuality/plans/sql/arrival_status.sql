-- Each clean row's arrival delay and its bucket.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
)
SELECT year, month, day, arr_delay, CASE WHEN arr_delay < 0 THEN 'early' WHEN arr_delay <= 15 THEN 'on_time' ELSE 'late' END AS arr_status FROM clean
