-- Per store-week with invoice rows: shipment costs no report counts and fees ignored on shipment rows.
WITH d AS (
    SELECT DISTINCT invoice_file, row_no, store_code, period_start, type, store_order_number,
           CAST(CASE WHEN NOT isnan(handling_fee) THEN handling_fee ELSE 0 END AS DECIMAL(18,2)) AS hf,
           CAST(CASE WHEN NOT isnan(total_shipping_cost) THEN total_shipping_cost ELSE 0 END AS DECIMAL(18,2)) AS sc,
           CAST(CASE WHEN NOT isnan(packaging) THEN packaging ELSE 0 END AS DECIMAL(18,2)) AS pk,
           CAST(CASE WHEN NOT isnan(ltl_freight) THEN ltl_freight ELSE 0 END AS DECIMAL(18,2))
           + CAST(CASE WHEN NOT isnan(label_fee) THEN label_fee ELSE 0 END AS DECIMAL(18,2))
           + CAST(CASE WHEN NOT isnan(receiving) THEN receiving ELSE 0 END AS DECIMAL(18,2))
           + CAST(CASE WHEN NOT isnan(returns) THEN returns ELSE 0 END AS DECIMAL(18,2))
           + CAST(CASE WHEN NOT isnan(storage) THEN storage ELSE 0 END AS DECIMAL(18,2)) AS other
    FROM invoice_charges
),
names AS (SELECT DISTINCT store_code, period_start, name FROM order_lines),
t AS (SELECT d.*, (type = 'Shipment Order' AND store_order_number IS NOT NULL AND NOT EXISTS (
                     SELECT 1 FROM names n WHERE n.store_code = d.store_code AND n.period_start = d.period_start
                     AND n.name = d.store_order_number)) AS unmatched,
             (lower(type) = 'shipment order' AND type <> 'Shipment Order') AS wrong_case
      FROM d)
SELECT store_code, period_start,
       count(*) FILTER (WHERE unmatched) AS unmatched_rows,
       CAST(coalesce(sum(hf + sc + pk) FILTER (WHERE unmatched), 0) AS DECIMAL(18,2)) AS unmatched_cost,
       count(*) FILTER (WHERE wrong_case) AS wrong_case_rows,
       CAST(coalesce(sum(hf + sc + pk + other) FILTER (WHERE wrong_case), 0) AS DECIMAL(18,2)) AS wrong_case_cost,
       CAST(coalesce(sum(other) FILTER (WHERE type = 'Shipment Order'), 0) AS DECIMAL(18,2)) AS ignored_fees
FROM t GROUP BY store_code, period_start
