-- Weekly summaries summed per store and calendar month, with margin from the sums.
WITH s AS ({period_summary}),
m AS (
    SELECT store_code, CAST(date_trunc('month', period_start) AS DATE) AS month, count(*) AS weeks,
           count(*) FILTER (WHERE Gross_Profit IS NULL) AS weeks_without_profit,
           CAST(coalesce(sum(Gross_Revenue), 0) AS DECIMAL(18,2)) AS Gross_Revenue,
           CAST(coalesce(sum(Shipping_Collected), 0) AS DECIMAL(18,2)) AS Shipping_Collected,
           CAST(coalesce(sum(Taxes_Collected), 0) AS DECIMAL(18,2)) AS Taxes_Collected,
           coalesce(sum(COGS_Total), 0.0) AS COGS_Total,
           CAST(coalesce(sum(Shipping_Costs_Total), 0) AS DECIMAL(18,2)) AS Shipping_Costs_Total,
           coalesce(sum(Gross_Profit), 0.0) AS Gross_Profit,
           CAST(coalesce(sum(Total_Inventory_Sold_Bars), 0) AS BIGINT) AS Total_Inventory_Sold_Bars
    FROM s GROUP BY store_code, CAST(date_trunc('month', period_start) AS DATE)
)
SELECT store_code, month, weeks, weeks_without_profit, Gross_Revenue, Shipping_Collected, Taxes_Collected,
       COGS_Total, Shipping_Costs_Total, Gross_Profit,
       CASE WHEN Gross_Revenue <> 0
            THEN Gross_Profit / (CAST(Gross_Revenue AS DOUBLE) + CAST(Shipping_Collected AS DOUBLE)) END AS Gross_Margin,
       Total_Inventory_Sold_Bars
FROM m
