-- Current row of each flight, counted if it has both delays.
WITH current AS (
    SELECT * FROM (SELECT flight_id, month, loaded_at, CASE WHEN NOT isnan(dep_delay) THEN dep_delay END AS dep_delay,
                          CASE WHEN NOT isnan(arr_delay) THEN arr_delay END AS arr_delay FROM flights)
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC, arr_delay DESC NULLS LAST,
                               dep_delay DESC NULLS LAST, month DESC) = 1
)
SELECT month, CASE WHEN total < 0 THEN 'early' WHEN total <= 15 THEN 'on_time' ELSE 'late' END AS delay_category,
       count(*) AS num_flights, avg(total) AS avg_delay
FROM (SELECT month, dep_delay + arr_delay AS total FROM current) WHERE total IS NOT NULL GROUP BY ALL
