-- The current version of each flight_id: latest delivery, then a present
-- arr_delay, then the greater arr_delay, then the greater dep_delay.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY flight_id
        ORDER BY loaded_at DESC,
                 (arr_delay IS NOT NULL AND NOT isnan(arr_delay)) DESC,
                 CASE WHEN arr_delay IS NOT NULL AND NOT isnan(arr_delay) THEN arr_delay END DESC NULLS LAST,
                 CASE WHEN dep_delay IS NOT NULL AND NOT isnan(dep_delay) THEN dep_delay END DESC NULLS LAST,
                 year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST,
                 dep_time DESC NULLS LAST, sched_dep_time DESC NULLS LAST, dep_delay DESC NULLS LAST,
                 arr_time DESC NULLS LAST, sched_arr_time DESC NULLS LAST, arr_delay DESC NULLS LAST,
                 carrier DESC NULLS LAST, flight DESC NULLS LAST, tailnum DESC NULLS LAST,
                 origin DESC NULLS LAST, dest DESC NULLS LAST, air_time DESC NULLS LAST,
                 distance DESC NULLS LAST) AS rn
    FROM flights
)
SELECT flight_id, year, month, day, dep_time, sched_dep_time, dep_delay, arr_time,
       sched_arr_time, arr_delay, carrier, flight, tailnum, origin, dest, air_time,
       distance, loaded_at
FROM ranked WHERE rn = 1
