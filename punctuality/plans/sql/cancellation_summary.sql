-- Cancelled and diverted rows per airline and month.
SELECT upper(trim(carrier)) AS carrier, month, count(*) AS rows,
       count(*) FILTER (WHERE dep_delay IS NULL AND dep_time IS NULL) AS cancelled,
       count(*) FILTER (WHERE NOT (dep_delay IS NULL AND dep_time IS NULL)
                          AND arr_delay IS NULL AND arr_time IS NULL) AS diverted
FROM flights GROUP BY ALL
