-- Pair count and mean total delay per category.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
pairs AS (
    SELECT d.year, d.month, d.day, d.dep_delay, a.arr_delay,
           d.dep_delay + a.arr_delay AS total_delay
    FROM clean d
    JOIN clean a
      ON d.year IS NOT DISTINCT FROM a.year
     AND d.month IS NOT DISTINCT FROM a.month
     AND d.day IS NOT DISTINCT FROM a.day
),
merged AS (
    SELECT p.*, CASE WHEN p.total_delay < 0 THEN 'early'
                     WHEN p.total_delay <= 15 THEN 'on_time' ELSE 'late' END AS delay_category
    FROM pairs p
    LEFT JOIN weather w
      ON p.year = w.year AND p.month = w.month AND p.day = w.day
)
SELECT delay_category, count(*) AS num_flights, avg(total_delay) AS avg_delay
FROM merged GROUP BY delay_category
