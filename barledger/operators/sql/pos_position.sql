-- Weekly sales-team stock position per store-week.
WITH s AS ({period_summary}),
l AS (SELECT store_code, period_start,
             CAST(coalesce(sum(total_bars_sold) FILTER (WHERE exclude_from_bars_sold), 0) AS BIGINT) AS sendout
      FROM ({master_log}) GROUP BY store_code, period_start),
p AS ({period_params}),
j AS (SELECT s.store_code, s.period_start, coalesce(l.sendout, 0) AS sendout_bars,
             coalesce(p.pos_bars, 0) + coalesce(l.sendout, 0) AS to_sell,
             coalesce(p.tot_pos_bars, 0) + coalesce(l.sendout, 0) AS given,
             s.Bars_Sold_This_Week AS singles_sold, s.Weekly_Ending_Inventory_Bars AS ending
      FROM s LEFT JOIN l ON l.store_code = s.store_code AND l.period_start = s.period_start
      LEFT JOIN p ON p.store_code = s.store_code AND p.period_start = s.period_start)
SELECT store_code, period_start, CAST(sendout_bars AS BIGINT) AS sendout_bars, CAST(to_sell AS BIGINT) AS to_sell,
       CAST(given AS BIGINT) AS given, CAST(singles_sold AS BIGINT) AS singles_sold,
       CAST(to_sell - singles_sold AS BIGINT) AS outstanding, CAST(ending - given AS BIGINT) AS left_at_3pl,
       ending - given < 0 AS negative
FROM j
