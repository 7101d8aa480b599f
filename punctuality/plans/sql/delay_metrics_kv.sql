-- Cache rows of pair counts per category plus last_update as of the latest delivery.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
pairs AS (
    SELECT d.year, d.month, d.day, d.dep_delay + a.arr_delay AS total_delay
    FROM clean d
    JOIN clean a
      ON d.year IS NOT DISTINCT FROM a.year
     AND d.month IS NOT DISTINCT FROM a.month
     AND d.day IS NOT DISTINCT FROM a.day
),
merged AS (
    SELECT CASE WHEN p.total_delay < 0 THEN 'early'
                WHEN p.total_delay <= 15 THEN 'on_time' ELSE 'late' END AS delay_category,
           p.total_delay
    FROM pairs p
    LEFT JOIN weather w ON p.year = w.year AND p.month = w.month AND p.day = w.day
),
stats AS (
    SELECT delay_category, count(*) AS n, avg(total_delay) AS mean FROM merged GROUP BY ALL
),
as_of AS (
    SELECT strftime(timezone('UTC', max(loaded_at)), '%Y-%m-%dT%H:%M:%S.%f') AS ts FROM flights
)
SELECT 'delay:' || delay_category AS key, 'count' AS field, CAST(n AS VARCHAR) AS value FROM stats
UNION ALL
SELECT 'last_update', NULL, ts FROM as_of
