-- Each clean flight with its own delays, its date's weather and its category.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
)
SELECT c.flight_id, c.year, c.month, c.day,
       c.dep_delay, CASE WHEN c.dep_delay < 0 THEN 'early' WHEN c.dep_delay <= 15 THEN 'on_time' ELSE 'late' END AS dep_status,
       c.arr_delay, CASE WHEN c.arr_delay < 0 THEN 'early' WHEN c.arr_delay <= 15 THEN 'on_time' ELSE 'late' END AS arr_status,
       w.temp_c, w.wind_kph, w.humidity, w.precip_mm, w.visibility_km,
       c.dep_delay + c.arr_delay AS total_delay,
       CASE WHEN (c.dep_delay + c.arr_delay) < 0 THEN 'early' WHEN (c.dep_delay + c.arr_delay) <= 15 THEN 'on_time' ELSE 'late' END AS delay_category
FROM clean c
LEFT JOIN weather w ON c.year = w.year AND c.month = w.month AND c.day = w.day
