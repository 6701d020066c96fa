-- Exported orders (store, order number) that no shipment row of the same store, in any week, names.
WITH lines AS (SELECT DISTINCT export_file, row_no, store_code, period_start, name, total, financial_status
               FROM order_lines),
shipped AS (SELECT DISTINCT store_code, store_order_number AS name FROM invoice_charges
            WHERE type = 'Shipment Order' AND store_order_number IS NOT NULL),
open_orders AS (
    SELECT store_code, name, min(period_start) AS order_period, count(*) AS lines,
           arg_min(total, {'f': export_file, 'r': row_no}) FILTER (WHERE total IS NOT NULL) AS total_text,
           arg_min(financial_status, {'f': export_file, 'r': row_no})
               FILTER (WHERE financial_status IS NOT NULL) AS financial_status
    FROM lines l
    WHERE NOT EXISTS (SELECT 1 FROM shipped s WHERE s.store_code = l.store_code AND s.name = l.name)
    GROUP BY store_code, name
)
SELECT store_code, name, order_period, lines,
       CASE WHEN regexp_full_match(total_text, '-?[0-9]+(\.[0-9]+)?') THEN CAST(total_text AS DECIMAL(18,2)) END AS total,
       financial_status
FROM open_orders
