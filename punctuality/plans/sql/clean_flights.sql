-- Clean rows: both delays present (not NULL, not NaN), working columns.
SELECT flight_id, year, month, day, dep_time, dep_delay, arr_time, arr_delay,
       carrier, origin, dest
FROM flights
WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
  AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
