-- Per date: clean rows, weather rows and the merged rows they make.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
per_date AS (SELECT year, month, day, count(*) AS flights FROM clean GROUP BY ALL),
wk AS (SELECT year, month, day, count(*) AS weather_rows FROM weather GROUP BY ALL)
SELECT p.year, p.month, p.day, p.flights,
       coalesce(w.weather_rows, 0) AS weather_rows,
       CAST(p.flights * p.flights * greatest(coalesce(w.weather_rows, 0), 1) AS BIGINT) AS merged_rows
FROM per_date p
LEFT JOIN wk w ON p.year = w.year AND p.month = w.month AND p.day = w.day
