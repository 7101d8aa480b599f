-- All journeys of a day from the busiest airport, by where and when they arrive and their number of legs.
WITH RECURSIVE legs AS (
    SELECT DISTINCT leg_id, service_date, tailnum, upper(trim(origin)) AS origin, upper(trim(dest)) AS dest,
           sched_dep_at, sched_arr_at, dep_at, arr_at
    FROM aircraft_legs
    WHERE (leg_id, loaded_at) IN (SELECT (leg_id, max(loaded_at)) FROM aircraft_legs GROUP BY leg_id)
), busiest AS (
    SELECT origin FROM legs GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), journeys AS (
    SELECT service_date, dest AS airport, sched_arr_at AS arrives_at, 1 AS legs
    FROM legs WHERE origin = (SELECT origin FROM busiest)
    UNION
    SELECT l.service_date, l.dest, l.sched_arr_at, j.legs + 1
    FROM journeys j JOIN legs l ON l.service_date = j.service_date AND l.origin = j.airport
     AND l.sched_dep_at >= j.arrives_at + INTERVAL 30 MINUTE
)
SELECT service_date, airport, min(arrives_at) AS arrives_at, arg_min(legs, (arrives_at, legs)) AS legs
FROM journeys WHERE airport <> (SELECT origin FROM busiest) GROUP BY service_date, airport
