-- Month by category at flight grain, rows repeated per weather row of the date.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
facts AS (
    SELECT c.month, c.dep_delay + c.arr_delay AS total_delay
    FROM clean c
    LEFT JOIN weather w ON c.year = w.year AND c.month = w.month AND c.day = w.day
)
SELECT month, CASE WHEN total_delay < 0 THEN 'early' WHEN total_delay <= 15 THEN 'on_time' ELSE 'late' END AS delay_category,
       count(*) AS num_flights, avg(total_delay) AS avg_delay
FROM facts GROUP BY ALL
