-- Aircraft on the ground are counted at every arrival and midnight; the count can only rise at these.
WITH legs AS (
    SELECT DISTINCT leg_id, service_date, tailnum, upper(trim(origin)) AS origin, upper(trim(dest)) AS dest,
           sched_dep_at, sched_arr_at, dep_at, arr_at
    FROM aircraft_legs
    WHERE (leg_id, loaded_at) IN (SELECT (leg_id, max(loaded_at)) FROM aircraft_legs GROUP BY leg_id)
), turns AS (
    SELECT dest AS airport, arr_at AS since, lead(dep_at) OVER w AS until, lead(origin) OVER w AS leaves_from
    FROM legs WHERE tailnum IS NOT NULL AND dep_at IS NOT NULL AND arr_at IS NOT NULL
    WINDOW w AS (PARTITION BY tailnum ORDER BY sched_dep_at, leg_id)
), stays AS (
    SELECT * FROM turns WHERE leaves_from = airport AND until > since
), moments AS (
    SELECT airport, since AS moment FROM stays
    UNION
    SELECT airport, unnest(generate_series(date_trunc('day', since) + INTERVAL 1 DAY, until, INTERVAL 1 DAY)) FROM stays
), counted AS (
    SELECT airport, moment, count(*) AS aircraft
    FROM moments JOIN stays USING (airport) WHERE since <= moment AND moment < until
    GROUP BY airport, moment
)
SELECT airport, CAST(moment AS DATE) AS date, max(aircraft) AS peak, arg_min(moment, (-aircraft, moment)) AS peak_at
FROM counted GROUP BY airport, CAST(moment AS DATE)
