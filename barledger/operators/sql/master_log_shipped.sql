-- Older ledger: shipped order lines only, older price bands, samples classed by unit price.
WITH lines AS (
WITH ol AS (
    SELECT DISTINCT export_file, row_no, store_code, period_start, name, paid_at, email, source,
           lineitem_quantity, lineitem_price, subtotal, discount_amount, shipping, taxes, total
    FROM order_lines
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(lineitem_quantity, '-?[0-9]+(\.[0-9]+)?')
             THEN CAST(regexp_extract(lineitem_quantity, '^(-?[0-9]+)', 1) AS BIGINT) END AS q,
        CASE WHEN regexp_full_match(lineitem_price, '-?[0-9]+(\.[0-9]+)?') THEN CAST(lineitem_price AS DOUBLE) END AS p,
        CASE WHEN regexp_full_match(subtotal, '-?[0-9]+(\.[0-9]+)?') THEN CAST(subtotal AS DECIMAL(18,2)) END AS m_subtotal,
        CASE WHEN regexp_full_match(discount_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount AS DECIMAL(18,2)) END AS m_discount,
        CASE WHEN regexp_full_match(shipping, '-?[0-9]+(\.[0-9]+)?') THEN CAST(shipping AS DECIMAL(18,2)) END AS m_shipping,
        CASE WHEN regexp_full_match(taxes, '-?[0-9]+(\.[0-9]+)?') THEN CAST(taxes AS DECIMAL(18,2)) END AS m_tax,
        CASE WHEN regexp_full_match(total, '-?[0-9]+(\.[0-9]+)?') THEN CAST(total AS DECIMAL(18,2)) END AS m_total
    FROM ol
), cls AS (
    SELECT *, CASE WHEN p > 20 THEN 'box' WHEN p < 5 THEN 'bar' END AS pack
    FROM typed
), bars AS (
    SELECT *, coalesce(q * CASE pack WHEN 'bar' THEN 1 WHEN 'box' THEN 7 END, 0) AS b
    FROM cls
)
SELECT store_code, period_start, name AS order_ID, paid_at AS order_date, email, pack AS box_or_bar_or_case,
       source, q AS line_item_quantity, CAST(b AS BIGINT) AS total_bars_sold, p AS line_item_price,
       m_subtotal AS subtotal, m_discount AS discount, m_shipping AS shipping, m_tax AS tax, m_total AS total,
       b * (39891.91::DOUBLE / 15848) AS bar_cogs, CAST(NULL AS DECIMAL(18,2)) AS total_shipping_cost
FROM bars
),
inv AS (SELECT DISTINCT * FROM invoice_charges),
fees AS (SELECT *,
            CAST(CASE WHEN NOT isnan(handling_fee) THEN handling_fee ELSE 0 END AS DECIMAL(18,2))
            + CAST(CASE WHEN NOT isnan(total_shipping_cost) THEN total_shipping_cost ELSE 0 END AS DECIMAL(18,2))
            + CAST(CASE WHEN NOT isnan(packaging) THEN packaging ELSE 0 END AS DECIMAL(18,2)) AS cost,
            CASE WHEN NOT isnan(total_quantity) THEN total_quantity END AS qd,
            CASE WHEN NOT isnan(total_price) THEN total_price END AS tp
         FROM inv WHERE type = 'Shipment Order'),
samples AS (SELECT *, CASE WHEN qd IS NOT NULL AND qd <> 0 THEN tp / qd END AS u,
                   CAST(trunc(qd) AS BIGINT) AS q FROM fees WHERE store_order_number IS NULL),
sample_cls AS (SELECT *, CASE WHEN qd IS NULL OR qd <= 0 THEN NULL WHEN u > 20 THEN 'box' WHEN u < 10 THEN 'bar' END AS pack
               FROM samples),
sample_bars AS (SELECT *, coalesce(q * CASE pack WHEN 'bar' THEN 1 WHEN 'box' THEN 7 END, 0) AS b FROM sample_cls)
SELECT l.store_code, l.period_start, l.order_ID, l.order_date, l.email, l.box_or_bar_or_case AS box_or_bar, l.source,
       l.line_item_quantity, l.total_bars_sold, l.line_item_price, l.subtotal, l.discount, l.shipping, l.tax, l.total,
       l.bar_cogs, CAST(f.cost AS DECIMAL(18,2)) AS total_shipping_cost
FROM lines l JOIN fees f
  ON f.store_order_number IS NOT NULL AND l.store_code = f.store_code AND l.period_start = f.period_start
 AND l.order_ID = f.store_order_number
UNION ALL
SELECT store_code, period_start, order_code, actual_shipment_date, 'FREE SAMPLE BOX', pack, 'free_sample', q,
       CAST(b AS BIGINT), u, CAST(NULL AS DECIMAL(18,2)),
       CAST(CASE WHEN NOT isnan(custom_discount) THEN custom_discount END AS DECIMAL(18,2)),
       CAST(NULL AS DECIMAL(18,2)), CAST(CASE WHEN NOT isnan(total_tax) THEN total_tax END AS DECIMAL(18,2)),
       CAST(NULL AS DECIMAL(18,2)), b * (39891.91::DOUBLE / 15848), CAST(cost AS DECIMAL(18,2))
FROM sample_bars
