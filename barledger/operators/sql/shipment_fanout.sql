-- Per store-week order with several shipments or lines: revenue, bars and shipping cost the ledger join repeats.
WITH lines AS (
    SELECT store_code, period_start, order_ID AS name, count(*) AS n,
           sum(total - tax - shipping) AS revenue, sum(total_bars_sold) AS bars
    FROM ({orders_log}) GROUP BY store_code, period_start, order_ID
),
ships AS (
    SELECT store_code, period_start, store_order_number AS name, count(*) AS s,
           sum(CAST(CASE WHEN NOT isnan(handling_fee) THEN handling_fee ELSE 0 END AS DECIMAL(18,2))
               + CAST(CASE WHEN NOT isnan(total_shipping_cost) THEN total_shipping_cost ELSE 0 END AS DECIMAL(18,2))
               + CAST(CASE WHEN NOT isnan(packaging) THEN packaging ELSE 0 END AS DECIMAL(18,2))) AS cost
    FROM (SELECT DISTINCT invoice_file, row_no, store_code, period_start, type, store_order_number,
                 handling_fee, total_shipping_cost, packaging FROM invoice_charges)
    WHERE type = 'Shipment Order' AND store_order_number IS NOT NULL
    GROUP BY store_code, period_start, store_order_number
)
SELECT l.store_code, l.period_start, l.name AS order_name, s.s AS shipment_rows, l.n AS line_rows,
       CAST((s.s - 1) * coalesce(l.revenue, 0) AS DECIMAL(18,2)) AS extra_revenue,
       CAST((s.s - 1) * coalesce(l.bars, 0) AS BIGINT) AS extra_bars,
       CAST((l.n - 1) * s.cost AS DECIMAL(18,2)) AS extra_shipping_cost
FROM lines l JOIN ships s ON s.store_code = l.store_code AND s.period_start = l.period_start AND s.name = l.name
WHERE s.s > 1 OR l.n > 1
