-- Monthly flights and mean arrival delay per route, routes with 50 or more clean rows.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
r AS (SELECT upper(trim(origin)) AS origin, upper(trim(dest)) AS dest, month, arr_delay FROM clean),
ok AS (SELECT origin, dest FROM r GROUP BY ALL HAVING count(*) >= 50)
SELECT r.origin, r.dest, r.month, count(*) AS flights, avg(r.arr_delay) AS avg_arr_delay
FROM r JOIN ok ON r.origin = ok.origin AND r.dest = ok.dest
GROUP BY ALL
