-- Data-quality counts per invoice file.
WITH all_rows AS (SELECT invoice_file, count(*) AS n FROM invoice_charges GROUP BY invoice_file),
d AS (SELECT DISTINCT * FROM invoice_charges)
SELECT d.invoice_file, count(*) AS rows, any_value(a.n) - count(*) AS repeated,
       count(*) FILTER (WHERE type IS NULL) AS null_type,
       count(*) FILTER (WHERE lower(type) = 'shipment order' AND type <> 'Shipment Order') AS wrong_case,
       count(*) FILTER (WHERE coalesce(isnan(handling_fee), false) OR coalesce(isnan(total_shipping_cost), false)
                           OR coalesce(isnan(packaging), false) OR coalesce(isnan(ltl_freight), false)
                           OR coalesce(isnan(label_fee), false) OR coalesce(isnan(receiving), false)
                           OR coalesce(isnan(returns), false) OR coalesce(isnan(storage), false)) AS nan_fee,
       count(*) FILTER (WHERE type = 'Shipment Order' AND actual_shipment_date IS NULL) AS undated_shipments,
       count(*) FILTER (WHERE type = 'Shipment Order' AND store_order_number IS NOT NULL
                           AND NOT starts_with(store_order_number, '#')) AS odd_order_number
FROM d JOIN all_rows a ON a.invoice_file = d.invoice_file
GROUP BY d.invoice_file
