-- Mean delays by ISO weekday, calendar dates only.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
d AS (
    SELECT *, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS flight_date
    FROM clean
)
SELECT CAST(isodow(flight_date) AS INTEGER) AS weekday, count(*) AS flights,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM d WHERE flight_date IS NOT NULL GROUP BY ALL
