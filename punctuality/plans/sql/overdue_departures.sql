-- Current legs that did not leave within two hours after schedule.
WITH legs AS (
    SELECT DISTINCT leg_id, upper(trim(origin)) AS origin, sched_dep_at, dep_at FROM aircraft_legs
    WHERE (leg_id, loaded_at) IN (SELECT (leg_id, max(loaded_at)) FROM aircraft_legs GROUP BY leg_id)
)
SELECT leg_id, origin, sched_dep_at, sched_dep_at + INTERVAL 2 HOUR AS overdue_at
FROM legs WHERE dep_at IS NULL OR dep_at > sched_dep_at + INTERVAL 2 HOUR
