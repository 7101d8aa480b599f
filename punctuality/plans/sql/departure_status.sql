-- Each clean row's departure delay and its bucket.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
)
SELECT year, month, day, dep_delay, CASE WHEN dep_delay < 0 THEN 'early' WHEN dep_delay <= 15 THEN 'on_time' ELSE 'late' END AS dep_status FROM clean
