-- Every month's figures as they stood at the end of each month with deliveries.
WITH snapshots AS (
    SELECT DISTINCT (date_trunc('month', loaded_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH)::DATE AS as_of FROM flights
), present AS (
    SELECT flight_id, year, month, loaded_at, CASE WHEN NOT isnan(dep_delay) THEN dep_delay END AS dep,
           CASE WHEN NOT isnan(arr_delay) THEN arr_delay END AS arr
    FROM flights
), ranked AS (
    SELECT s.as_of, p.*, row_number() OVER (
        PARTITION BY s.as_of, flight_id
        ORDER BY loaded_at DESC, arr DESC NULLS LAST, dep DESC NULLS LAST, year DESC, month DESC) AS place
    FROM snapshots s JOIN present p ON (p.loaded_at AT TIME ZONE 'UTC') < s.as_of
)
SELECT as_of, year, month, count(*) AS flights, avg(dep + arr) AS avg_total_delay
FROM ranked WHERE place = 1 AND dep IS NOT NULL AND arr IS NOT NULL
GROUP BY as_of, year, month
