-- The weather readings, every row unchanged.
SELECT year, month, day, temp_c, wind_kph, humidity, precip_mm, visibility_km FROM weather
