-- Per aircraft and month: distinct flights, routes and airlines.
SELECT tailnum, month, count(DISTINCT flight_id) AS flights,
       count(DISTINCT upper(trim(origin)) || chr(1) || upper(trim(dest))) AS routes,
       count(DISTINCT upper(trim(carrier))) AS carriers
FROM flights
WHERE tailnum IS NOT NULL
GROUP BY tailnum, month
