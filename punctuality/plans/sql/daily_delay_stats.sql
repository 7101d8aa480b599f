-- Daily on-time performance at flight grain.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
b AS (SELECT *, dep_delay + arr_delay AS t, CASE WHEN (dep_delay + arr_delay) < 0 THEN 'early' WHEN (dep_delay + arr_delay) <= 15 THEN 'on_time' ELSE 'late' END AS cat FROM clean)
SELECT year, month, day, count(*) AS flights, avg(t) AS avg_total_delay,
       avg(CASE WHEN cat = 'early' THEN 1.0 ELSE 0.0 END) AS early_share,
       avg(CASE WHEN cat = 'on_time' THEN 1.0 ELSE 0.0 END) AS on_time_share,
       avg(CASE WHEN cat = 'late' THEN 1.0 ELSE 0.0 END) AS late_share
FROM b GROUP BY ALL
