-- Cache entries of routes that are absent, outdated or of no current route.
WITH routes AS (
    SELECT 'route:' || upper(trim(origin)) || '-' || upper(trim(dest)) AS key, count(*) AS n,
           sum((dep_delay + arr_delay)::DECIMAL(18, 4))::DECIMAL(30, 4) AS total
    FROM flights
    WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND NOT isnan(dep_delay) AND NOT isnan(arr_delay)
    GROUP BY 1
), rounded AS (
    SELECT key, n, total < 0 AS negative, (2 * (abs(total) * 10000)::HUGEINT + n) // (2 * n) AS parts FROM routes
), wanted AS (
    SELECT key, 'count' AS field, n::VARCHAR AS value FROM rounded
    UNION ALL
    SELECT key, 'avg_delay', CASE WHEN negative AND parts > 0 THEN '-' ELSE '' END
        || (parts // 10000)::VARCHAR || '.' || lpad((parts % 10000)::VARCHAR, 4, '0') FROM rounded
)
SELECT w.key, w.field, CASE WHEN c.key IS NULL THEN 'insert' ELSE 'update' END AS change,
       c.value AS old_value, w.value AS new_value
FROM wanted w LEFT JOIN metric_cache c ON c.key = w.key AND c.field = w.field
WHERE c.value IS DISTINCT FROM w.value
UNION ALL
SELECT key, field, 'delete', value, NULL FROM metric_cache
WHERE starts_with(key, 'route:') AND key NOT IN (SELECT key FROM routes)
