-- Late legs with equally many punctual legs of the aircraft before them form a chain.
WITH legs AS (
    SELECT DISTINCT leg_id, service_date, tailnum, upper(trim(origin)) AS origin, upper(trim(dest)) AS dest,
           sched_dep_at, sched_arr_at, dep_at, arr_at
    FROM aircraft_legs
    WHERE (leg_id, loaded_at) IN (SELECT (leg_id, max(loaded_at)) FROM aircraft_legs GROUP BY leg_id)
), flown AS (
    SELECT *, (epoch_us(arr_at) - epoch_us(sched_arr_at)) / 6e7 AS delay
    FROM legs WHERE tailnum IS NOT NULL AND dep_at IS NOT NULL AND arr_at IS NOT NULL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY tailnum ORDER BY sched_dep_at, leg_id)
              - row_number() OVER (PARTITION BY tailnum, delay > 15 ORDER BY sched_dep_at, leg_id) AS run
    FROM flown
)
SELECT tailnum, arg_min(leg_id, (sched_dep_at, leg_id)) AS first_leg_id,
       arg_max(leg_id, (sched_dep_at, leg_id)) AS last_leg_id, arg_min(origin, (sched_dep_at, leg_id)) AS origin,
       count(*) AS legs, max(delay) AS max_delay
FROM runs WHERE delay > 15 GROUP BY tailnum, run
