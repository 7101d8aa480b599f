-- Per-class precision, recall, F1 and support, accuracy, macro and weighted
-- averages for the stand-in prediction (bucket of 2 * dep_delay).
WITH clean AS (
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
s AS (
    SELECT CASE WHEN (dep_delay + arr_delay) < 0 THEN 0 WHEN (dep_delay + arr_delay) <= 15 THEN 1 ELSE 2 END AS target, CASE WHEN (2 * dep_delay) < 0 THEN 0 WHEN (2 * dep_delay) <= 15 THEN 1 ELSE 2 END AS prediction
    FROM clean
),
classes AS (SELECT target AS c FROM s UNION SELECT prediction FROM s),
per AS (
    SELECT c,
           (SELECT count(*) FROM s WHERE target = c) AS support,
           (SELECT count(*) FROM s WHERE prediction = c) AS predicted,
           (SELECT count(*) FROM s WHERE target = c AND prediction = c) AS tp
    FROM classes
),
m AS (
    SELECT c, support, tp,
           CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
    FROM per
),
f AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                   ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM m
),
n AS (SELECT count(*) AS n FROM s)
SELECT CAST(c AS VARCHAR) AS row, precision, recall, f1, support FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL, (SELECT sum(tp) FROM f) / n, n FROM n
UNION ALL
SELECT 'macro avg', (SELECT avg(precision) FROM f), (SELECT avg(recall) FROM f),
       (SELECT avg(f1) FROM f), n FROM n
UNION ALL
SELECT 'weighted avg', (SELECT sum(precision * support) FROM f) / n,
       (SELECT sum(recall * support) FROM f) / n, (SELECT sum(f1 * support) FROM f) / n, n FROM n
