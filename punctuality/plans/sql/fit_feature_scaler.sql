-- Mean and population standard deviation (1 when 0) of each model feature.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
)
SELECT 'month' AS feature, avg(month) AS mean,
       CASE WHEN stddev_pop(month) = 0 THEN 1.0 ELSE stddev_pop(month) END AS scale FROM clean
UNION ALL
SELECT 'dep_delay', avg(dep_delay),
       CASE WHEN stddev_pop(dep_delay) = 0 THEN 1.0 ELSE stddev_pop(dep_delay) END FROM clean
UNION ALL
SELECT 'arr_delay', avg(arr_delay),
       CASE WHEN stddev_pop(arr_delay) = 0 THEN 1.0 ELSE stddev_pop(arr_delay) END FROM clean
