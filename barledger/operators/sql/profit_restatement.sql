-- Reported profit, its repeated and missing parts, and the profit summed anew over every distinct row once.
WITH s AS ({period_summary}), ol AS ({orders_log}), ml AS ({master_log}), sm AS ({ledger_samples}), u AS ({uncounted_costs}),
inv AS (SELECT DISTINCT * FROM invoice_charges),
fees AS (
    SELECT store_code, period_start, sum(CAST(CASE WHEN NOT isnan(fee) THEN fee ELSE 0 END AS DECIMAL(18,2))) AS fees,
           sum(CASE WHEN type = 'Shipment Order' AND kind < 4 AND (store_order_number IS NULL OR (store_code, period_start,
               store_order_number) IN (SELECT (store_code, period_start, name) FROM order_lines))
               THEN CAST(CASE WHEN NOT isnan(fee) THEN fee ELSE 0 END AS DECIMAL(18,2)) ELSE 0 END) AS carried
    FROM (SELECT *, unnest([handling_fee, total_shipping_cost, packaging, ltl_freight, label_fee, receiving, returns, storage]) AS fee,
                 unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS kind FROM inv) GROUP BY ALL
),
once AS (SELECT store_code, period_start, coalesce(sum(total - tax - shipping), 0) + coalesce(sum(shipping), 0) AS sales,
                sum(bar_cogs) AS cogs FROM ol GROUP BY ALL),
logged AS (SELECT store_code, period_start, coalesce(sum(total - tax - shipping), 0) + coalesce(sum(shipping), 0) AS sales,
                  sum(bar_cogs) AS cogs, coalesce(sum(total_shipping_cost), 0) AS ship FROM ml GROUP BY ALL),
samples AS (SELECT store_code, period_start, sum(bar_cogs) AS cogs FROM sm GROUP BY ALL)
SELECT s.store_code, s.period_start, s.Gross_Profit AS reported_profit,
       CAST(coalesce(l.sales, 0) - coalesce(o.sales, 0) AS DECIMAL(18,2)) AS repeated_sales,
       coalesce(l.cogs, 0) - coalesce(o.cogs, 0) - coalesce(m.cogs, 0) AS repeated_cogs,
       CAST(coalesce(l.ship, 0) - coalesce(f.carried, 0) AS DECIMAL(18,2)) AS repeated_shipping,
       CAST(coalesce(u.unmatched_cost + u.wrong_case_cost + u.ignored_fees, 0) AS DECIMAL(18,2)) AS missed_charges,
       coalesce(o.sales, 0)::DOUBLE - coalesce(o.cogs, 0) - coalesce(m.cogs, 0) - coalesce(f.fees, 0)::DOUBLE
           - s.Payment_Processing_Fee::DOUBLE AS restated_profit
FROM s LEFT JOIN once o USING (store_code, period_start) LEFT JOIN logged l USING (store_code, period_start)
LEFT JOIN samples m USING (store_code, period_start) LEFT JOIN fees f USING (store_code, period_start)
LEFT JOIN u USING (store_code, period_start)
