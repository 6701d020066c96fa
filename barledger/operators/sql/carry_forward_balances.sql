-- Stock chained week to week per store from the first week's typed start, with sales-team running balances.
WITH s AS ({period_summary}),
l AS (SELECT store_code, period_start,
             coalesce(sum(total_bars_sold) FILTER (WHERE exclude_from_bars_sold), 0) AS t
      FROM ({master_log}) GROUP BY store_code, period_start),
p AS ({period_params}),
k AS (SELECT s.store_code, s.period_start, s.Total_Inventory_Sold_Bars AS sold, s.Bars_Sold_This_Week AS singles,
             coalesce(l.t, 0) AS t, p.starting_inventory AS typed_start, p.pos_bars, p.tot_pos_bars,
             row_number() OVER (PARTITION BY s.store_code ORDER BY s.period_start) AS pos
      FROM s LEFT JOIN l ON l.store_code = s.store_code AND l.period_start = s.period_start
      LEFT JOIN p ON p.store_code = s.store_code AND p.period_start = s.period_start),
f AS (SELECT store_code, typed_start AS start0, coalesce(pos_bars, 0) AS pos0, coalesce(tot_pos_bars, 0) AS tot0
      FROM k WHERE pos = 1),
c AS (SELECT k.*, f.start0, f.pos0, f.tot0,
             sum(sold) OVER w AS sold_sum,
             count(*) FILTER (WHERE sold IS NULL) OVER w AS sold_nulls,
             sum(t) OVER w AS t_sum,
             sum(t - singles) OVER w AS out_sum,
             count(*) FILTER (WHERE singles IS NULL) OVER w AS singles_nulls
      FROM k JOIN f ON f.store_code = k.store_code
      WINDOW w AS (PARTITION BY k.store_code ORDER BY k.period_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
e AS (SELECT *, CASE WHEN sold_nulls = 0 THEN start0 - sold_sum END AS ending FROM c)
SELECT store_code, period_start,
       CAST(CASE WHEN pos = 1 THEN start0
                 ELSE lag(ending) OVER (PARTITION BY store_code ORDER BY period_start) END AS BIGINT) AS opening,
       CAST(ending AS BIGINT) AS ending,
       CAST(tot0 + t_sum AS BIGINT) AS given,
       CAST(CASE WHEN singles_nulls = 0 THEN pos0 + out_sum END AS BIGINT) AS outstanding,
       CAST(typed_start AS BIGINT) AS typed_start
FROM e
