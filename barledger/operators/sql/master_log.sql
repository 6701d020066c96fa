-- The ledger: each distinct order line joined to every matching shipment of its store and week, plus samples.
WITH lines AS ({orders_log}),
inv AS (SELECT DISTINCT * FROM invoice_charges),
ships AS (
    SELECT store_code, period_start, store_order_number AS order_ID,
           CASE WHEN coalesce(hf, sc, pk) IS NOT NULL
                THEN CAST(coalesce(hf, 0) + coalesce(sc, 0) + coalesce(pk, 0) AS DECIMAL(18,2)) END AS cost
    FROM (SELECT *,
            CAST(CASE WHEN NOT isnan(handling_fee) THEN handling_fee END AS DECIMAL(18,2)) AS hf,
            CAST(CASE WHEN NOT isnan(total_shipping_cost) THEN total_shipping_cost END AS DECIMAL(18,2)) AS sc,
            CAST(CASE WHEN NOT isnan(packaging) THEN packaging END AS DECIMAL(18,2)) AS pk
          FROM inv WHERE type = 'Shipment Order' AND store_order_number IS NOT NULL)
)
SELECT l.store_code, l.period_start, l.order_ID, l.order_date, l.email, l.box_or_bar_or_case, l.source,
       l.line_item_quantity, l.total_bars_sold, l.line_item_price, l.subtotal, l.discount, l.shipping, l.tax,
       l.total, l.bar_cogs, s.cost AS total_shipping_cost, false AS exclude_from_bars_sold
FROM lines l LEFT JOIN ships s
  ON l.store_code = s.store_code AND l.period_start = s.period_start AND l.order_ID = s.order_ID
UNION ALL
SELECT * FROM ({ledger_samples})
