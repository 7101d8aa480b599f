-- Rows per UTC delivery date, rows over one day late and the largest lag.
WITH d AS (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date,
           try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS flight_date
    FROM flights
),
l AS (SELECT load_date, date_diff('day', flight_date, load_date) AS lag FROM d)
SELECT load_date, count(*) AS rows,
       count(*) FILTER (WHERE lag > 1) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY load_date
