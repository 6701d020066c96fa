-- Bars sold per store-week without samples or send-outs, and the average over that week and the three before.
WITH w AS (
    SELECT store_code, period_start,
           CAST(coalesce(sum(total_bars_sold) FILTER (WHERE source IS NULL
                         OR source NOT IN ('free_sample', 'sales_team')), 0) AS BIGINT) AS bars
    FROM ({master_log}) GROUP BY store_code, period_start
)
SELECT a.store_code, a.period_start, any_value(a.bars) AS bars, avg(b.bars) AS rate_4wk
FROM w a JOIN w b ON b.store_code = a.store_code
 AND b.period_start BETWEEN a.period_start - INTERVAL 21 DAY AND a.period_start
GROUP BY a.store_code, a.period_start
