-- Per month: the busiest origin against all other origins.
WITH clean AS (
    SELECT upper(trim(origin)) AS origin, month, dep_delay FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
hub AS (SELECT origin AS hub FROM clean GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)
SELECT month,
       (SELECT hub FROM hub) AS hub,
       count(*) FILTER (WHERE origin = (SELECT hub FROM hub)) AS hub_flights,
       avg(dep_delay) FILTER (WHERE origin = (SELECT hub FROM hub)) AS hub_avg_dep_delay,
       count(*) FILTER (WHERE origin <> (SELECT hub FROM hub)) AS other_flights,
       avg(dep_delay) FILTER (WHERE origin <> (SELECT hub FROM hub)) AS other_avg_dep_delay
FROM clean GROUP BY month
