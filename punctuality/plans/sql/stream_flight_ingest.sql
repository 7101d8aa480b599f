-- Every clean row with the working columns and its delivery time.
SELECT flight_id, year, month, day, dep_time, dep_delay, arr_time, arr_delay,
       carrier, origin, dest, loaded_at
FROM flights
WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
  AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
