-- Departure delay by scheduled departure hour (24 read as 0).
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
)
SELECT CAST(CASE WHEN floor(sched_dep_time / 100) = 24 THEN 0
                 ELSE floor(sched_dep_time / 100) END AS INTEGER) AS hour,
       count(*) AS flights, avg(dep_delay) AS avg_dep_delay,
       avg(CASE WHEN dep_delay > 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM clean GROUP BY ALL
