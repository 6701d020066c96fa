-- Weeks of stock left at the trailing four-week sales rate, per store-week with a known ending stock.
WITH s AS (SELECT store_code, period_start, Weekly_Ending_Inventory_Bars AS ending FROM ({period_summary})
           WHERE Weekly_Ending_Inventory_Bars IS NOT NULL),
r AS ({weekly_sales_rate})
SELECT s.store_code, s.period_start, s.ending, r.rate_4wk,
       CASE WHEN r.rate_4wk <> 0 THEN s.ending / r.rate_4wk END AS cover_weeks
FROM s LEFT JOIN r ON r.store_code = s.store_code AND r.period_start = s.period_start
