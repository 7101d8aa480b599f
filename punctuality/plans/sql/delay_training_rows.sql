-- Label and feature array of every clean row.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
)
SELECT flight_id, CAST(CASE WHEN (dep_delay + arr_delay) < 0 THEN 0 WHEN (dep_delay + arr_delay) <= 15 THEN 1 ELSE 2 END AS INTEGER) AS target,
       [CAST(month AS DOUBLE), dep_delay, arr_delay] AS features
FROM clean
