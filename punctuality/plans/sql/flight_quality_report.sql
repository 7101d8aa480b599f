-- Per feed column: NULLs, NaNs and distinct non-NULL values.
SELECT 'flight_id' AS column_name, count(*) FILTER (WHERE flight_id IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS nan_rows, count(DISTINCT flight_id) AS distinct_values
FROM flights
UNION ALL
SELECT 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS nan_rows, count(DISTINCT year) AS distinct_values
FROM flights
UNION ALL
SELECT 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS nan_rows, count(DISTINCT month) AS distinct_values
FROM flights
UNION ALL
SELECT 'day' AS column_name, count(*) FILTER (WHERE day IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS nan_rows, count(DISTINCT day) AS distinct_values
FROM flights
UNION ALL
SELECT 'dep_time' AS column_name, count(*) FILTER (WHERE dep_time IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS nan_rows, count(DISTINCT dep_time) AS distinct_values
FROM flights
UNION ALL
SELECT 'sched_dep_time' AS column_name, count(*) FILTER (WHERE sched_dep_time IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS nan_rows, count(DISTINCT sched_dep_time) AS distinct_values
FROM flights
UNION ALL
SELECT 'dep_delay' AS column_name, count(*) FILTER (WHERE dep_delay IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE isnan(dep_delay)) AS BIGINT) AS nan_rows, count(DISTINCT dep_delay) AS distinct_values
FROM flights
UNION ALL
SELECT 'arr_time' AS column_name, count(*) FILTER (WHERE arr_time IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS nan_rows, count(DISTINCT arr_time) AS distinct_values
FROM flights
UNION ALL
SELECT 'sched_arr_time' AS column_name, count(*) FILTER (WHERE sched_arr_time IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS nan_rows, count(DISTINCT sched_arr_time) AS distinct_values
FROM flights
UNION ALL
SELECT 'arr_delay' AS column_name, count(*) FILTER (WHERE arr_delay IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE isnan(arr_delay)) AS BIGINT) AS nan_rows, count(DISTINCT arr_delay) AS distinct_values
FROM flights
UNION ALL
SELECT 'carrier' AS column_name, count(*) FILTER (WHERE carrier IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS nan_rows, count(DISTINCT carrier) AS distinct_values
FROM flights
UNION ALL
SELECT 'flight' AS column_name, count(*) FILTER (WHERE flight IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS nan_rows, count(DISTINCT flight) AS distinct_values
FROM flights
UNION ALL
SELECT 'tailnum' AS column_name, count(*) FILTER (WHERE tailnum IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS nan_rows, count(DISTINCT tailnum) AS distinct_values
FROM flights
UNION ALL
SELECT 'origin' AS column_name, count(*) FILTER (WHERE origin IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS nan_rows, count(DISTINCT origin) AS distinct_values
FROM flights
UNION ALL
SELECT 'dest' AS column_name, count(*) FILTER (WHERE dest IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS nan_rows, count(DISTINCT dest) AS distinct_values
FROM flights
UNION ALL
SELECT 'air_time' AS column_name, count(*) FILTER (WHERE air_time IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE isnan(air_time)) AS BIGINT) AS nan_rows, count(DISTINCT air_time) AS distinct_values
FROM flights
UNION ALL
SELECT 'distance' AS column_name, count(*) FILTER (WHERE distance IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE isnan(distance)) AS BIGINT) AS nan_rows, count(DISTINCT distance) AS distinct_values
FROM flights
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS nan_rows, count(DISTINCT loaded_at) AS distinct_values
FROM flights
