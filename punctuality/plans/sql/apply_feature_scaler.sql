-- Standardized model features of every clean row.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
s AS (
    SELECT avg(month) AS mm, CASE WHEN stddev_pop(month) = 0 THEN 1.0 ELSE stddev_pop(month) END AS sm,
           avg(dep_delay) AS md, CASE WHEN stddev_pop(dep_delay) = 0 THEN 1.0 ELSE stddev_pop(dep_delay) END AS sd,
           avg(arr_delay) AS ma, CASE WHEN stddev_pop(arr_delay) = 0 THEN 1.0 ELSE stddev_pop(arr_delay) END AS sa
    FROM clean
)
SELECT flight_id, (month - mm) / sm AS z_month, (dep_delay - md) / sd AS z_dep_delay,
       (arr_delay - ma) / sa AS z_arr_delay
FROM clean, s
