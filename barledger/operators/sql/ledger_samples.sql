-- Free-sample and sales-team rows of the ledger, from shipments without an order number.
WITH inv AS (SELECT DISTINCT * FROM invoice_charges),
s AS (
    SELECT *,
        CASE WHEN NOT isnan(total_quantity) THEN CAST(trunc(total_quantity) AS BIGINT) END AS q,
        CASE WHEN NOT isnan(total_price) THEN total_price END AS tp,
        (lower(coalesce(description, '')) LIKE '%gtm%' OR lower(coalesce(description, '')) LIKE '%sales team%'
         OR contains(lower(coalesce(description, '')), 'sales_team')
         OR lower(coalesce(description, '')) LIKE '%marketing%') AS team,
        CAST(CASE WHEN NOT isnan(handling_fee) THEN handling_fee END AS DECIMAL(18,2)) AS hf,
        CAST(CASE WHEN NOT isnan(total_shipping_cost) THEN total_shipping_cost END AS DECIMAL(18,2)) AS sc,
        CAST(CASE WHEN NOT isnan(packaging) THEN packaging END AS DECIMAL(18,2)) AS pk
    FROM inv
    WHERE type = 'Shipment Order' AND store_order_number IS NULL
)
SELECT store_code, period_start, order_code AS order_ID, actual_shipment_date AS order_date,
       CASE WHEN team THEN 'SENT TO SALES TEAM' ELSE 'FREE SAMPLES' END AS email,
       'box' AS box_or_bar_or_case,
       CASE WHEN team THEN 'sales_team' ELSE 'free_sample' END AS source,
       q AS line_item_quantity, CAST(coalesce(q * 7, 0) AS BIGINT) AS total_bars_sold,
       CASE WHEN team THEN 0.0 WHEN q <> 0 THEN tp / q END AS line_item_price,
       CASE WHEN team THEN CAST(0 AS DECIMAL(18,2)) END AS subtotal,
       CASE WHEN team THEN CAST(0 AS DECIMAL(18,2))
            ELSE CAST(CASE WHEN NOT isnan(custom_discount) THEN custom_discount END AS DECIMAL(18,2)) END AS discount,
       CASE WHEN team THEN CAST(0 AS DECIMAL(18,2)) END AS shipping,
       CASE WHEN team THEN CAST(0 AS DECIMAL(18,2))
            ELSE CAST(CASE WHEN NOT isnan(total_tax) THEN total_tax END AS DECIMAL(18,2)) END AS tax,
       CASE WHEN team THEN CAST(0 AS DECIMAL(18,2)) END AS total,
       CASE WHEN team THEN 0.0 ELSE coalesce(q * 7, 0) * (39891.91::DOUBLE / 15848) END AS bar_cogs,
       CASE WHEN coalesce(hf, sc, pk) IS NOT NULL
            THEN CAST(coalesce(hf, 0) + coalesce(sc, 0) + coalesce(pk, 0) AS DECIMAL(18,2)) END AS total_shipping_cost,
       team AS exclude_from_bars_sold
FROM s
