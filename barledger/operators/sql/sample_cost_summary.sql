-- Cost of free samples and sales-team send-outs per store, week and source, from the ledger's sample rows.
SELECT store_code, period_start, source, count(*) AS shipments,
       CAST(coalesce(sum(total_bars_sold), 0) AS BIGINT) AS bars,
       coalesce(sum(bar_cogs), 0.0) AS cogs,
       CAST(coalesce(sum(total_shipping_cost), 0) AS DECIMAL(18,2)) AS shipping_cost,
       count(*) FILTER (WHERE line_item_quantity IS NULL OR line_item_quantity = 0) AS zero_or_null_qty
FROM ({ledger_samples})
GROUP BY store_code, period_start, source
