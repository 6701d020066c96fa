-- Shipment rows naming an order of their store that is not in the shipment's own week.
WITH inv AS (SELECT DISTINCT invoice_file, row_no, store_code, period_start, type, store_order_number,
                    handling_fee, total_shipping_cost, packaging FROM invoice_charges
             WHERE type = 'Shipment Order' AND store_order_number IS NOT NULL),
orders AS (SELECT store_code, name, min(period_start) AS order_period FROM order_lines GROUP BY store_code, name),
same_week AS (SELECT DISTINCT store_code, period_start, name FROM order_lines),
fees AS (SELECT *,
            CAST(CASE WHEN NOT isnan(handling_fee) THEN handling_fee END AS DECIMAL(18,2)) AS hf,
            CAST(CASE WHEN NOT isnan(total_shipping_cost) THEN total_shipping_cost END AS DECIMAL(18,2)) AS sc,
            CAST(CASE WHEN NOT isnan(packaging) THEN packaging END AS DECIMAL(18,2)) AS pk
         FROM inv)
SELECT f.invoice_file, f.row_no, f.store_code, f.store_order_number AS order_name, o.order_period,
       f.period_start AS ship_period,
       CAST(trunc(date_diff('day', o.order_period, f.period_start) / 7) AS INTEGER) AS weeks_late,
       CASE WHEN coalesce(hf, sc, pk) IS NOT NULL
            THEN CAST(coalesce(hf, 0) + coalesce(sc, 0) + coalesce(pk, 0) AS DECIMAL(18,2)) END AS shipment_cost
FROM fees f JOIN orders o ON o.store_code = f.store_code AND o.name = f.store_order_number
WHERE NOT EXISTS (SELECT 1 FROM same_week w WHERE w.store_code = f.store_code AND w.period_start = f.period_start
                  AND w.name = f.store_order_number)
