-- Clean rows per bucket of each row's own total delay.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
)
SELECT CASE WHEN (dep_delay + arr_delay) < 0 THEN 'early' WHEN (dep_delay + arr_delay) <= 15 THEN 'on_time' ELSE 'late' END AS delay_category, count(*) AS flights
FROM clean GROUP BY ALL
