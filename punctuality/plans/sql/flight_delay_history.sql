-- Reported delays of each flight; a version holds until the next report that differs.
WITH present AS (
    SELECT flight_id, loaded_at, CASE WHEN NOT isnan(dep_delay) THEN dep_delay END AS dep_delay,
           CASE WHEN NOT isnan(arr_delay) THEN arr_delay END AS arr_delay
    FROM flights
), reports AS (
    SELECT * FROM present QUALIFY row_number() OVER (
        PARTITION BY flight_id, loaded_at ORDER BY arr_delay DESC NULLS LAST, dep_delay DESC NULLS LAST) = 1
), compared AS (
    SELECT *, lag(struct_pack(d := dep_delay, a := arr_delay)) OVER (PARTITION BY flight_id ORDER BY loaded_at)
              IS DISTINCT FROM struct_pack(d := dep_delay, a := arr_delay) AS changed
    FROM reports
)
SELECT flight_id, CAST(row_number() OVER w AS INT) AS version, dep_delay, arr_delay, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to
FROM compared WHERE changed WINDOW w AS (PARTITION BY flight_id ORDER BY loaded_at)
