-- The twenty qualifying routes (50 flights or more) with the worst mean arrival delay.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
routes AS (
    SELECT upper(trim(origin)) AS origin, upper(trim(dest)) AS dest,
           count(*) AS flights, avg(arr_delay) AS avg_arr_delay
    FROM clean GROUP BY ALL HAVING count(*) >= 50
)
SELECT CAST(row_number() OVER (ORDER BY avg_arr_delay DESC, origin, dest) AS INTEGER) AS rank,
       origin, dest, flights, avg_arr_delay
FROM routes
ORDER BY rank
LIMIT 20
