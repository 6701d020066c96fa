-- Per store-week: rows, bars, product revenue and shipping cost of the current and the older ledger, side by side.
WITH cur AS (SELECT store_code, period_start, count(*) AS n, sum(total_bars_sold) AS bars,
                    sum(total - tax - shipping) AS revenue, sum(total_shipping_cost) AS ship
             FROM ({master_log}) GROUP BY store_code, period_start),
leg AS (SELECT store_code, period_start, count(*) AS n, sum(total_bars_sold) AS bars,
               sum(total - tax - shipping) AS revenue, sum(total_shipping_cost) AS ship
        FROM ({master_log_shipped}) GROUP BY store_code, period_start),
k AS (SELECT store_code, period_start FROM cur UNION SELECT store_code, period_start FROM leg)
SELECT k.store_code, k.period_start,
       coalesce(c.n, 0) AS current_rows, coalesce(l.n, 0) AS legacy_rows,
       CAST(coalesce(c.bars, 0) AS BIGINT) AS current_bars, CAST(coalesce(l.bars, 0) AS BIGINT) AS legacy_bars,
       CAST(coalesce(c.revenue, 0) AS DECIMAL(18,2)) AS current_revenue,
       CAST(coalesce(l.revenue, 0) AS DECIMAL(18,2)) AS legacy_revenue,
       CAST(coalesce(c.ship, 0) AS DECIMAL(18,2)) AS current_ship_cost,
       CAST(coalesce(l.ship, 0) AS DECIMAL(18,2)) AS legacy_ship_cost
FROM k LEFT JOIN cur c ON c.store_code = k.store_code AND c.period_start = k.period_start
LEFT JOIN leg l ON l.store_code = k.store_code AND l.period_start = k.period_start
