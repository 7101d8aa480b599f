-- Per carrier: flights, share touching the busiest airport, arrival delay on and off it.
WITH clean AS (
    SELECT upper(trim(carrier)) AS carrier, upper(trim(origin)) AS origin,
           upper(trim(dest)) AS dest, arr_delay
    FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
ends AS (SELECT origin AS airport FROM clean UNION ALL SELECT dest FROM clean),
hub AS (SELECT airport AS hub FROM ends GROUP BY airport ORDER BY count(*) DESC, airport LIMIT 1),
t AS (SELECT c.*, (c.origin = h.hub OR c.dest = h.hub) AS on_hub FROM clean c, hub h)
SELECT carrier, count(*) AS flights,
       count(*) FILTER (WHERE on_hub) / count(*) AS hub_share,
       avg(arr_delay) FILTER (WHERE on_hub) AS hub_avg_arr_delay,
       avg(arr_delay) FILTER (WHERE NOT on_hub) AS other_avg_arr_delay
FROM t GROUP BY carrier
