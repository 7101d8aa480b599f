-- Clean rows per fifteen-minute bin of total delay.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
)
SELECT CAST(15 * floor((dep_delay + arr_delay) / 15) AS DOUBLE) AS bin_start,
       count(*) AS flights
FROM clean GROUP BY ALL
