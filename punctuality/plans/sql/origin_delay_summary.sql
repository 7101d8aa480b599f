-- Punctuality per departure airport.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
)
SELECT upper(trim(origin)) AS origin, count(*) AS flights,
       avg(dep_delay) AS avg_dep_delay,
       avg(CASE WHEN dep_delay > 15 THEN 1.0 ELSE 0.0 END) AS p_late_departure,
       count(DISTINCT upper(trim(dest))) AS routes
FROM clean GROUP BY ALL
