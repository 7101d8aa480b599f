-- Days of an airport against its daily means of the 28 days before.
WITH daily AS (
    SELECT upper(trim(origin)) AS origin, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS flight_date,
           count(*) AS flights, avg(dep_delay) AS avg_dep_delay
    FROM flights
    WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND NOT isnan(dep_delay) AND NOT isnan(arr_delay)
      AND day IS NOT NULL
    GROUP BY 1, 2
)
SELECT d.origin, d.flight_date, any_value(d.flights) AS flights, any_value(d.avg_dep_delay) AS avg_dep_delay,
       count(b.flights) AS baseline_days,
       CASE WHEN count(b.flights) >= 7 THEN avg(b.avg_dep_delay) END AS baseline_delay,
       count(b.flights) >= 7
           AND any_value(d.avg_dep_delay) > avg(b.avg_dep_delay) + 3 * stddev_pop(b.avg_dep_delay) AS alert
FROM daily d LEFT JOIN daily b
  ON b.origin = d.origin AND b.flight_date BETWEEN d.flight_date - 28 AND d.flight_date - 1
WHERE d.flight_date IS NOT NULL
GROUP BY d.origin, d.flight_date
