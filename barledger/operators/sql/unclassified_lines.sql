-- Order-log lines whose price is in no pack band, per store, week and price.
SELECT store_code, period_start, line_item_price, count(*) AS lines,
       CAST(coalesce(sum(line_item_quantity), 0) AS BIGINT) AS units, count(DISTINCT order_ID) AS orders
FROM ({orders_log})
WHERE box_or_bar_or_case IS NULL
GROUP BY store_code, period_start, line_item_price
