-- Per flight date: rows delivered before midnight UTC starting the third
-- day after the date are accepted, later ones counted as dropped.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
d AS (
    SELECT *, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS flight_date,
           dep_delay + arr_delay AS t
    FROM clean
),
a AS (
    SELECT *, timezone('UTC', loaded_at) < CAST(flight_date + INTERVAL 3 DAY AS TIMESTAMP) AS accepted
    FROM d WHERE flight_date IS NOT NULL
)
SELECT flight_date, count(*) FILTER (WHERE accepted) AS flights,
       avg(t) FILTER (WHERE accepted) AS avg_total_delay,
       avg(CASE WHEN t > 15 THEN 1.0 ELSE 0.0 END) FILTER (WHERE accepted) AS late_share,
       count(*) FILTER (WHERE NOT accepted) AS dropped_rows
FROM a GROUP BY flight_date
