-- Orders with a line paid (date part of paid_at) before the week of the export that holds it.
SELECT store_code, name, period_start, min(paid_date) AS paid_date,
       CAST(date_diff('day', min(paid_date), period_start) AS INTEGER) AS days_late
FROM (SELECT store_code, name, period_start, TRY_CAST(substr(paid_at, 1, 10) AS DATE) AS paid_date FROM order_lines)
WHERE paid_date < period_start
GROUP BY store_code, name, period_start
