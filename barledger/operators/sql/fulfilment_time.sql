-- Exact percentiles of the days from payment to first shipment, per store and order week.
WITH o AS (SELECT store_code, name, order_period, CAST(paid_at[1:10] AS DATE) AS paid FROM ({order_headers}) WHERE paid_at IS NOT NULL),
s AS (SELECT store_code, store_order_number AS name, min(CAST(actual_shipment_date[1:10] AS DATE)) AS sent
      FROM invoice_charges WHERE type = 'Shipment Order' AND store_order_number IS NOT NULL GROUP BY ALL)
SELECT store_code, order_period, count(*) AS paid_orders, count(sent) AS shipped,
       quantile_disc(sent - paid, 0.5)::INT AS p50_days, quantile_disc(sent - paid, 0.9)::INT AS p90_days,
       max(sent - paid)::INT AS slowest_days
FROM o LEFT JOIN s USING (store_code, name) GROUP BY ALL
