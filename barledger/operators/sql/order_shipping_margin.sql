-- Per shipped order: shipping charged to the buyer against all warehouse charges for its shipments, any week.
WITH lines AS (SELECT DISTINCT export_file, row_no, store_code, name, shipping FROM order_lines),
orders AS (SELECT store_code, name,
                  arg_min(shipping, {'f': export_file, 'r': row_no}) FILTER (WHERE shipping IS NOT NULL) AS ship_text
           FROM lines GROUP BY store_code, name),
inv AS (SELECT DISTINCT invoice_file, row_no, store_code, store_order_number,
               handling_fee, total_shipping_cost, packaging FROM invoice_charges
        WHERE type = 'Shipment Order' AND store_order_number IS NOT NULL),
cost AS (SELECT store_code, store_order_number AS name, count(*) AS shipments,
                CAST(sum(CAST(CASE WHEN NOT isnan(handling_fee) THEN handling_fee ELSE 0 END AS DECIMAL(18,2))
                         + CAST(CASE WHEN NOT isnan(total_shipping_cost) THEN total_shipping_cost ELSE 0 END AS DECIMAL(18,2))
                         + CAST(CASE WHEN NOT isnan(packaging) THEN packaging ELSE 0 END AS DECIMAL(18,2)))
                     AS DECIMAL(18,2)) AS shipment_cost
         FROM inv GROUP BY store_code, store_order_number),
j AS (SELECT o.store_code, o.name, c.shipments, c.shipment_cost,
             CASE WHEN regexp_full_match(ship_text, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ship_text AS DECIMAL(18,2)) END
                 AS shipping_collected
      FROM orders o JOIN cost c ON c.store_code = o.store_code AND c.name = o.name)
SELECT store_code, name, shipments, shipping_collected, shipment_cost,
       CAST(shipping_collected - shipment_cost AS DECIMAL(18,2)) AS margin
FROM j
