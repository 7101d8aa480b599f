-- Redelivery in the feed.
WITH versions AS (SELECT flight_id, count(*) AS copies FROM flights GROUP BY ALL),
distinct_rows AS (SELECT DISTINCT * FROM flights),
per_id AS (SELECT flight_id, count(*) AS n FROM distinct_rows GROUP BY flight_id)
SELECT (SELECT count(*) FROM flights) AS total_rows,
       (SELECT count(*) FROM distinct_rows) AS distinct_rows,
       (SELECT count(DISTINCT flight_id) FROM flights) AS distinct_flight_ids,
       (SELECT count(*) FROM per_id WHERE n >= 2) AS revised_flight_ids
