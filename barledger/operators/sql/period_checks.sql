-- Per store-week: pack bars from the summary against the ledger, and warehouse stock left after hand-outs.
WITH s AS ({period_summary}),
l AS (SELECT store_code, period_start,
             coalesce(sum(line_item_quantity) FILTER (WHERE box_or_bar_or_case = 'case'), 0) * 168 AS case_bars,
             coalesce(sum(line_item_quantity) FILTER (WHERE box_or_bar_or_case = 'box'), 0) * 7 AS box_bars,
             coalesce(sum(line_item_quantity) FILTER (WHERE box_or_bar_or_case = 'bar'), 0) AS single_bars
      FROM ({master_log})
      WHERE (email IS NULL OR lower(trim(email)) <> 'sent to sales team')
        AND (source IS NULL OR source <> 'sales_team')
      GROUP BY store_code, period_start),
p AS ({pos_position}),
checks AS (
    SELECT s.store_code, s.period_start, 'case_bars' AS "check", s.Cases_Sold_This_Week * 168 AS expected,
           coalesce(l.case_bars, 0) AS actual
    FROM s LEFT JOIN l ON l.store_code = s.store_code AND l.period_start = s.period_start
    UNION ALL
    SELECT s.store_code, s.period_start, 'box_bars', s.Boxes_Sold_This_Week * 7, coalesce(l.box_bars, 0)
    FROM s LEFT JOIN l ON l.store_code = s.store_code AND l.period_start = s.period_start
    UNION ALL
    SELECT s.store_code, s.period_start, 'single_bars', s.Bars_Sold_This_Week, coalesce(l.single_bars, 0)
    FROM s LEFT JOIN l ON l.store_code = s.store_code AND l.period_start = s.period_start
    UNION ALL
    SELECT store_code, period_start, 'left_at_3pl', 0, left_at_3pl FROM p
)
SELECT store_code, period_start, "check", CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual,
       CAST(actual - expected AS BIGINT) AS diff,
       coalesce(CASE WHEN "check" = 'left_at_3pl' THEN actual >= 0 ELSE actual - expected = 0 END, false) AS ok
FROM checks
