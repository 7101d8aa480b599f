-- Flight-grain statistics by year, month and category.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
)
SELECT year, month, CASE WHEN (dep_delay + arr_delay) < 0 THEN 'early' WHEN (dep_delay + arr_delay) <= 15 THEN 'on_time' ELSE 'late' END AS delay_category,
       count(*) AS num_flights, avg(dep_delay + arr_delay) AS avg_delay
FROM clean GROUP BY ALL
