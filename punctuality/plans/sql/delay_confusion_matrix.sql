-- Rows by true class (bucket of total delay) and stand-in prediction (bucket of 2 * dep_delay).
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
)
SELECT CAST(CASE WHEN (dep_delay + arr_delay) < 0 THEN 0 WHEN (dep_delay + arr_delay) <= 15 THEN 1 ELSE 2 END AS INTEGER) AS target,
       CAST(CASE WHEN (2 * dep_delay) < 0 THEN 0 WHEN (2 * dep_delay) <= 15 THEN 1 ELSE 2 END AS INTEGER) AS prediction,
       count(*) AS rows
FROM clean GROUP BY ALL
