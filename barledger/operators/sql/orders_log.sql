-- Line-level order log: one row per distinct export row, numbers from plain-number text.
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
    SELECT *, CASE WHEN p > 20 AND p < 100 THEN 'box' WHEN p > 250 AND p < 500 THEN 'case'
                   WHEN p < 6.5 THEN 'bar' END AS pack
    FROM typed
), bars AS (
    SELECT *, coalesce(q * CASE pack WHEN 'bar' THEN 1 WHEN 'box' THEN 7 WHEN 'case' THEN 168 END, 0) AS b
    FROM cls
)
SELECT store_code, period_start, name AS order_ID, paid_at AS order_date, email, pack AS box_or_bar_or_case,
       source, q AS line_item_quantity, CAST(b AS BIGINT) AS total_bars_sold, p AS line_item_price,
       m_subtotal AS subtotal, m_discount AS discount, m_shipping AS shipping, m_tax AS tax, m_total AS total,
       b * (39891.91::DOUBLE / 15848) AS bar_cogs, CAST(NULL AS DECIMAL(18,2)) AS total_shipping_cost
FROM bars
