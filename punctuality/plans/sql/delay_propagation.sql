-- Per aircraft and day: flown legs, turnarounds and delay carried over them.
WITH legs AS (
    SELECT leg_id, any_value(tailnum) AS tailnum, any_value(service_date) AS service_date,
           upper(trim(any_value(carrier))) AS carrier, upper(trim(any_value(origin))) AS origin,
           upper(trim(any_value(dest))) AS dest, any_value(sched_dep_at) AS sched_dep_at,
           any_value(sched_arr_at) AS sched_arr_at, any_value(dep_at) AS dep_at, any_value(arr_at) AS arr_at
    FROM aircraft_legs
    WHERE (leg_id, loaded_at) IN (SELECT (leg_id, max(loaded_at)) FROM aircraft_legs GROUP BY leg_id)
    GROUP BY leg_id
), flown AS (
    SELECT *, epoch_us(dep_at) / 6e7 - epoch_us(sched_dep_at) / 6e7 AS outbound,
           epoch_us(arr_at) / 6e7 - epoch_us(sched_arr_at) / 6e7 AS inbound,
           row_number() OVER (PARTITION BY tailnum, service_date ORDER BY sched_dep_at, leg_id) AS place
    FROM legs WHERE tailnum IS NOT NULL AND dep_at IS NOT NULL AND arr_at IS NOT NULL
)
SELECT a.tailnum, a.service_date, count(*) AS legs, count(b.leg_id) AS turnarounds,
       count(*) FILTER (b.leg_id IS NOT NULL AND round(a.inbound, 6) > 15) AS late_inbound,
       count(*) FILTER (round(a.inbound, 6) > 15 AND round(b.outbound, 6) > 15) AS carried_late,
       coalesce(sum(least(a.inbound, b.outbound)) FILTER (round(a.inbound, 6) > 0 AND round(b.outbound, 6) > 0), 0)
           AS carried_minutes
FROM flown a LEFT JOIN flown b
  ON a.tailnum = b.tailnum AND a.service_date = b.service_date AND b.place = a.place + 1 AND b.origin = a.dest
GROUP BY a.tailnum, a.service_date
