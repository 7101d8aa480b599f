-- Monthly punctuality per airline.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
)
SELECT upper(trim(carrier)) AS carrier, month, count(*) AS flights,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
       avg(CASE WHEN dep_delay + arr_delay > 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM clean GROUP BY ALL
