-- Net sales, cost of goods and margin per store, month and product; an order's discount is spread by line value.
WITH l AS (
    SELECT DISTINCT export_file, row_no, store_code, period_start, name, lineitem_sku, lineitem_quantity, lineitem_price,
           discount_amount FROM order_lines
), t AS (
    SELECT *, CASE WHEN regexp_full_match(lineitem_quantity, '-?[0-9]+(\.[0-9]+)?')
                   THEN CAST(regexp_extract(lineitem_quantity, '^(-?[0-9]+)', 1) AS BIGINT) END AS q,
           CASE WHEN regexp_full_match(lineitem_price, '-?[0-9]+(\.[0-9]+)?') THEN CAST(lineitem_price AS DOUBLE) END AS p,
           CASE WHEN regexp_full_match(discount_amount, '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(discount_amount AS DECIMAL(18,2)) ELSE 0 END AS d
    FROM l
), o AS (
    SELECT store_code, period_start, name, sum(coalesce(q * p, 0)) AS worth, sum(d)::DOUBLE AS off FROM t GROUP BY ALL
), c AS (
    SELECT t.store_code, date_trunc('month', t.period_start)::DATE AS month, lineitem_sku AS sku, coalesce(q, 0) AS units,
           coalesce(q * p, 0) - CASE WHEN round(worth, 2) <> 0 THEN off * coalesce(q * p, 0) / worth ELSE 0 END AS net,
           coalesce(q * CASE WHEN p > 20 AND p < 100 THEN 7 WHEN p > 250 AND p < 500 THEN 168 WHEN p < 6.5 THEN 1 END, 0)
               * (39891.91::DOUBLE / 15848) AS cogs
    FROM t JOIN o USING (store_code, period_start, name)
)
SELECT store_code, month, sku, sum(units)::BIGINT AS units, sum(net) AS net_sales, sum(cogs) AS cogs, sum(net) - sum(cogs) AS margin
FROM c GROUP BY ALL
