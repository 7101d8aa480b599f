-- One weather reading per date: means over the date's rows.
SELECT year, month, day,
       avg(temp_c) AS temp_c, avg(wind_kph) AS wind_kph, avg(humidity) AS humidity,
       avg(precip_mm) AS precip_mm, avg(visibility_km) AS visibility_km,
       count(*) AS source_rows
FROM weather GROUP BY ALL
