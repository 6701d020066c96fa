-- Product revenue per store-week against the same store's week exactly seven days before.
WITH s AS (SELECT store_code, period_start, Gross_Revenue FROM ({period_summary}))
SELECT a.store_code, a.period_start, a.Gross_Revenue AS revenue, b.Gross_Revenue AS prev_revenue,
       CAST(a.Gross_Revenue - b.Gross_Revenue AS DECIMAL(18,2)) AS change,
       CASE WHEN b.Gross_Revenue <> 0
            THEN CAST(a.Gross_Revenue - b.Gross_Revenue AS DOUBLE) / CAST(b.Gross_Revenue AS DOUBLE) END AS pct_change
FROM s a LEFT JOIN s b ON b.store_code = a.store_code AND b.period_start = a.period_start - INTERVAL 7 DAY
