-- Departure delay by the movements scheduled within half an hour at the airport.
WITH legs AS (
    SELECT leg_id, any_value(tailnum) AS tailnum, any_value(service_date) AS service_date,
           upper(trim(any_value(carrier))) AS carrier, upper(trim(any_value(origin))) AS origin,
           upper(trim(any_value(dest))) AS dest, any_value(sched_dep_at) AS sched_dep_at,
           any_value(sched_arr_at) AS sched_arr_at, any_value(dep_at) AS dep_at, any_value(arr_at) AS arr_at
    FROM aircraft_legs
    WHERE (leg_id, loaded_at) IN (SELECT (leg_id, max(loaded_at)) FROM aircraft_legs GROUP BY leg_id)
    GROUP BY leg_id
), movements AS (
    SELECT origin AS airport, sched_dep_at AS at FROM legs
    UNION ALL SELECT dest, sched_arr_at FROM legs
), busy AS (
    SELECT l.leg_id, count(*) - 1 AS traffic,
           any_value(epoch_us(l.dep_at) - epoch_us(l.sched_dep_at)) / 6e7 AS delay
    FROM legs l JOIN movements m
      ON m.airport = l.origin
     AND m.at BETWEEN l.sched_dep_at - INTERVAL 30 MINUTE AND l.sched_dep_at + INTERVAL 30 MINUTE
    WHERE l.dep_at IS NOT NULL
    GROUP BY l.leg_id
)
SELECT traffic, count(*) AS legs, avg(delay) AS avg_dep_delay, avg((delay > 15)::INT) AS late_share
FROM busy GROUP BY traffic
