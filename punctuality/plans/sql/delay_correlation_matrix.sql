-- Pearson correlation of every ordered pair of delay variables, NaN as missing.
WITH v AS (
    SELECT CASE WHEN isnan(dep_delay) THEN NULL ELSE dep_delay END AS dep_delay,
           CASE WHEN isnan(arr_delay) THEN NULL ELSE arr_delay END AS arr_delay,
           CASE WHEN isnan(dep_delay) OR isnan(arr_delay) THEN NULL ELSE dep_delay + arr_delay END AS total_delay,
           CASE WHEN isnan(distance) THEN NULL ELSE distance END AS distance,
           CASE WHEN isnan(air_time) THEN NULL ELSE air_time END AS air_time
    FROM flights
)
SELECT 'dep_delay' AS variable_1, 'dep_delay' AS variable_2,
       CASE WHEN regr_sxx(dep_delay, dep_delay) > 0 AND regr_syy(dep_delay, dep_delay) > 0
            THEN regr_sxy(dep_delay, dep_delay) / sqrt(regr_sxx(dep_delay, dep_delay) * regr_syy(dep_delay, dep_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'dep_delay' AS variable_1, 'arr_delay' AS variable_2,
       CASE WHEN regr_sxx(dep_delay, arr_delay) > 0 AND regr_syy(dep_delay, arr_delay) > 0
            THEN regr_sxy(dep_delay, arr_delay) / sqrt(regr_sxx(dep_delay, arr_delay) * regr_syy(dep_delay, arr_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'dep_delay' AS variable_1, 'total_delay' AS variable_2,
       CASE WHEN regr_sxx(dep_delay, total_delay) > 0 AND regr_syy(dep_delay, total_delay) > 0
            THEN regr_sxy(dep_delay, total_delay) / sqrt(regr_sxx(dep_delay, total_delay) * regr_syy(dep_delay, total_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'dep_delay' AS variable_1, 'distance' AS variable_2,
       CASE WHEN regr_sxx(dep_delay, distance) > 0 AND regr_syy(dep_delay, distance) > 0
            THEN regr_sxy(dep_delay, distance) / sqrt(regr_sxx(dep_delay, distance) * regr_syy(dep_delay, distance)) END AS pearson
FROM v
UNION ALL
SELECT 'dep_delay' AS variable_1, 'air_time' AS variable_2,
       CASE WHEN regr_sxx(dep_delay, air_time) > 0 AND regr_syy(dep_delay, air_time) > 0
            THEN regr_sxy(dep_delay, air_time) / sqrt(regr_sxx(dep_delay, air_time) * regr_syy(dep_delay, air_time)) END AS pearson
FROM v
UNION ALL
SELECT 'arr_delay' AS variable_1, 'dep_delay' AS variable_2,
       CASE WHEN regr_sxx(arr_delay, dep_delay) > 0 AND regr_syy(arr_delay, dep_delay) > 0
            THEN regr_sxy(arr_delay, dep_delay) / sqrt(regr_sxx(arr_delay, dep_delay) * regr_syy(arr_delay, dep_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'arr_delay' AS variable_1, 'arr_delay' AS variable_2,
       CASE WHEN regr_sxx(arr_delay, arr_delay) > 0 AND regr_syy(arr_delay, arr_delay) > 0
            THEN regr_sxy(arr_delay, arr_delay) / sqrt(regr_sxx(arr_delay, arr_delay) * regr_syy(arr_delay, arr_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'arr_delay' AS variable_1, 'total_delay' AS variable_2,
       CASE WHEN regr_sxx(arr_delay, total_delay) > 0 AND regr_syy(arr_delay, total_delay) > 0
            THEN regr_sxy(arr_delay, total_delay) / sqrt(regr_sxx(arr_delay, total_delay) * regr_syy(arr_delay, total_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'arr_delay' AS variable_1, 'distance' AS variable_2,
       CASE WHEN regr_sxx(arr_delay, distance) > 0 AND regr_syy(arr_delay, distance) > 0
            THEN regr_sxy(arr_delay, distance) / sqrt(regr_sxx(arr_delay, distance) * regr_syy(arr_delay, distance)) END AS pearson
FROM v
UNION ALL
SELECT 'arr_delay' AS variable_1, 'air_time' AS variable_2,
       CASE WHEN regr_sxx(arr_delay, air_time) > 0 AND regr_syy(arr_delay, air_time) > 0
            THEN regr_sxy(arr_delay, air_time) / sqrt(regr_sxx(arr_delay, air_time) * regr_syy(arr_delay, air_time)) END AS pearson
FROM v
UNION ALL
SELECT 'total_delay' AS variable_1, 'dep_delay' AS variable_2,
       CASE WHEN regr_sxx(total_delay, dep_delay) > 0 AND regr_syy(total_delay, dep_delay) > 0
            THEN regr_sxy(total_delay, dep_delay) / sqrt(regr_sxx(total_delay, dep_delay) * regr_syy(total_delay, dep_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'total_delay' AS variable_1, 'arr_delay' AS variable_2,
       CASE WHEN regr_sxx(total_delay, arr_delay) > 0 AND regr_syy(total_delay, arr_delay) > 0
            THEN regr_sxy(total_delay, arr_delay) / sqrt(regr_sxx(total_delay, arr_delay) * regr_syy(total_delay, arr_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'total_delay' AS variable_1, 'total_delay' AS variable_2,
       CASE WHEN regr_sxx(total_delay, total_delay) > 0 AND regr_syy(total_delay, total_delay) > 0
            THEN regr_sxy(total_delay, total_delay) / sqrt(regr_sxx(total_delay, total_delay) * regr_syy(total_delay, total_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'total_delay' AS variable_1, 'distance' AS variable_2,
       CASE WHEN regr_sxx(total_delay, distance) > 0 AND regr_syy(total_delay, distance) > 0
            THEN regr_sxy(total_delay, distance) / sqrt(regr_sxx(total_delay, distance) * regr_syy(total_delay, distance)) END AS pearson
FROM v
UNION ALL
SELECT 'total_delay' AS variable_1, 'air_time' AS variable_2,
       CASE WHEN regr_sxx(total_delay, air_time) > 0 AND regr_syy(total_delay, air_time) > 0
            THEN regr_sxy(total_delay, air_time) / sqrt(regr_sxx(total_delay, air_time) * regr_syy(total_delay, air_time)) END AS pearson
FROM v
UNION ALL
SELECT 'distance' AS variable_1, 'dep_delay' AS variable_2,
       CASE WHEN regr_sxx(distance, dep_delay) > 0 AND regr_syy(distance, dep_delay) > 0
            THEN regr_sxy(distance, dep_delay) / sqrt(regr_sxx(distance, dep_delay) * regr_syy(distance, dep_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'distance' AS variable_1, 'arr_delay' AS variable_2,
       CASE WHEN regr_sxx(distance, arr_delay) > 0 AND regr_syy(distance, arr_delay) > 0
            THEN regr_sxy(distance, arr_delay) / sqrt(regr_sxx(distance, arr_delay) * regr_syy(distance, arr_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'distance' AS variable_1, 'total_delay' AS variable_2,
       CASE WHEN regr_sxx(distance, total_delay) > 0 AND regr_syy(distance, total_delay) > 0
            THEN regr_sxy(distance, total_delay) / sqrt(regr_sxx(distance, total_delay) * regr_syy(distance, total_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'distance' AS variable_1, 'distance' AS variable_2,
       CASE WHEN regr_sxx(distance, distance) > 0 AND regr_syy(distance, distance) > 0
            THEN regr_sxy(distance, distance) / sqrt(regr_sxx(distance, distance) * regr_syy(distance, distance)) END AS pearson
FROM v
UNION ALL
SELECT 'distance' AS variable_1, 'air_time' AS variable_2,
       CASE WHEN regr_sxx(distance, air_time) > 0 AND regr_syy(distance, air_time) > 0
            THEN regr_sxy(distance, air_time) / sqrt(regr_sxx(distance, air_time) * regr_syy(distance, air_time)) END AS pearson
FROM v
UNION ALL
SELECT 'air_time' AS variable_1, 'dep_delay' AS variable_2,
       CASE WHEN regr_sxx(air_time, dep_delay) > 0 AND regr_syy(air_time, dep_delay) > 0
            THEN regr_sxy(air_time, dep_delay) / sqrt(regr_sxx(air_time, dep_delay) * regr_syy(air_time, dep_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'air_time' AS variable_1, 'arr_delay' AS variable_2,
       CASE WHEN regr_sxx(air_time, arr_delay) > 0 AND regr_syy(air_time, arr_delay) > 0
            THEN regr_sxy(air_time, arr_delay) / sqrt(regr_sxx(air_time, arr_delay) * regr_syy(air_time, arr_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'air_time' AS variable_1, 'total_delay' AS variable_2,
       CASE WHEN regr_sxx(air_time, total_delay) > 0 AND regr_syy(air_time, total_delay) > 0
            THEN regr_sxy(air_time, total_delay) / sqrt(regr_sxx(air_time, total_delay) * regr_syy(air_time, total_delay)) END AS pearson
FROM v
UNION ALL
SELECT 'air_time' AS variable_1, 'distance' AS variable_2,
       CASE WHEN regr_sxx(air_time, distance) > 0 AND regr_syy(air_time, distance) > 0
            THEN regr_sxy(air_time, distance) / sqrt(regr_sxx(air_time, distance) * regr_syy(air_time, distance)) END AS pearson
FROM v
UNION ALL
SELECT 'air_time' AS variable_1, 'air_time' AS variable_2,
       CASE WHEN regr_sxx(air_time, air_time) > 0 AND regr_syy(air_time, air_time) > 0
            THEN regr_sxy(air_time, air_time) / sqrt(regr_sxx(air_time, air_time) * regr_syy(air_time, air_time)) END AS pearson
FROM v
