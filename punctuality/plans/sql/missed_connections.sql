-- Per airport: connections of one airline with 30 to 180 minutes between them.
WITH legs AS (
    SELECT leg_id, any_value(tailnum) AS tailnum, any_value(service_date) AS service_date,
           upper(trim(any_value(carrier))) AS carrier, upper(trim(any_value(origin))) AS origin,
           upper(trim(any_value(dest))) AS dest, any_value(sched_dep_at) AS sched_dep_at,
           any_value(sched_arr_at) AS sched_arr_at, any_value(dep_at) AS dep_at, any_value(arr_at) AS arr_at
    FROM aircraft_legs
    WHERE (leg_id, loaded_at) IN (SELECT (leg_id, max(loaded_at)) FROM aircraft_legs GROUP BY leg_id)
    GROUP BY leg_id
)
SELECT i.dest AS airport, count(*) AS connections,
       count(*) FILTER (i.arr_at IS NULL OR o.dep_at IS NULL) AS cancelled,
       count(*) FILTER (o.dep_at < i.arr_at + INTERVAL 30 MINUTE) AS missed
FROM legs i JOIN legs o
  ON i.carrier = o.carrier AND i.dest = o.origin AND o.dest <> i.origin
 AND o.sched_dep_at BETWEEN i.sched_arr_at + INTERVAL 30 MINUTE AND i.sched_arr_at + INTERVAL 180 MINUTE
GROUP BY i.dest
