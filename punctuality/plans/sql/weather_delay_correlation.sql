-- Each weather reading against total delay over (flight, weather row) pairs.
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
j AS (
    SELECT c.dep_delay + c.arr_delay AS t, w.temp_c, w.wind_kph, w.humidity, w.precip_mm, w.visibility_km
    FROM clean c JOIN weather w ON c.year = w.year AND c.month = w.month AND c.day = w.day
)
SELECT 'temp_c' AS reading, count(temp_c) AS rows,
       CASE WHEN regr_sxx(t, temp_c) > 0 AND regr_syy(t, temp_c) > 0
            THEN regr_sxy(t, temp_c) / sqrt(regr_sxx(t, temp_c) * regr_syy(t, temp_c)) END AS pearson
FROM j
UNION ALL
SELECT 'wind_kph' AS reading, count(wind_kph) AS rows,
       CASE WHEN regr_sxx(t, wind_kph) > 0 AND regr_syy(t, wind_kph) > 0
            THEN regr_sxy(t, wind_kph) / sqrt(regr_sxx(t, wind_kph) * regr_syy(t, wind_kph)) END AS pearson
FROM j
UNION ALL
SELECT 'humidity' AS reading, count(humidity) AS rows,
       CASE WHEN regr_sxx(t, humidity) > 0 AND regr_syy(t, humidity) > 0
            THEN regr_sxy(t, humidity) / sqrt(regr_sxx(t, humidity) * regr_syy(t, humidity)) END AS pearson
FROM j
UNION ALL
SELECT 'precip_mm' AS reading, count(precip_mm) AS rows,
       CASE WHEN regr_sxx(t, precip_mm) > 0 AND regr_syy(t, precip_mm) > 0
            THEN regr_sxy(t, precip_mm) / sqrt(regr_sxx(t, precip_mm) * regr_syy(t, precip_mm)) END AS pearson
FROM j
UNION ALL
SELECT 'visibility_km' AS reading, count(visibility_km) AS rows,
       CASE WHEN regr_sxx(t, visibility_km) > 0 AND regr_syy(t, visibility_km) > 0
            THEN regr_sxy(t, visibility_km) / sqrt(regr_sxx(t, visibility_km) * regr_syy(t, visibility_km)) END AS pearson
FROM j
