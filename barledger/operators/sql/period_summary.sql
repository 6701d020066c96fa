-- Weekly profit and stock summary per store and week in the exports or invoices.
WITH ml AS ({master_log}),
params AS ({period_params}),
inv AS (SELECT DISTINCT * FROM invoice_charges),
keys AS (SELECT DISTINCT store_code, period_start FROM order_lines
         UNION SELECT DISTINCT store_code, period_start FROM invoice_charges),
totals AS (
    SELECT store_code, period_start,
        coalesce(sum(total - tax - shipping), 0) AS rev,
        coalesce(sum(shipping), 0) AS ship,
        coalesce(sum(tax), 0) AS tax,
        coalesce(sum(bar_cogs), 0) AS cogs,
        coalesce(sum(total_shipping_cost), 0) AS order_ship,
        coalesce(sum(CASE WHEN box_or_bar_or_case = 'case' AND source IS DISTINCT FROM 'sales_team' THEN line_item_quantity END), 0) AS cases,
        coalesce(sum(CASE WHEN box_or_bar_or_case = 'box' AND source IS DISTINCT FROM 'sales_team' THEN line_item_quantity END), 0) AS boxes,
        coalesce(sum(CASE WHEN box_or_bar_or_case = 'bar' AND source IS DISTINCT FROM 'sales_team' THEN line_item_quantity END), 0) AS singles,
        coalesce(sum(CASE WHEN NOT exclude_from_bars_sold THEN total_bars_sold END), 0) AS sold
    FROM ml GROUP BY store_code, period_start
),
extras AS (
    SELECT store_code, period_start, sum(
        coalesce(CAST(CASE WHEN NOT isnan(handling_fee) THEN handling_fee END AS DECIMAL(18,2)), 0)
      + coalesce(CAST(CASE WHEN NOT isnan(total_shipping_cost) THEN total_shipping_cost END AS DECIMAL(18,2)), 0)
      + coalesce(CAST(CASE WHEN NOT isnan(packaging) THEN packaging END AS DECIMAL(18,2)), 0)
      + coalesce(CAST(CASE WHEN NOT isnan(ltl_freight) THEN ltl_freight END AS DECIMAL(18,2)), 0)
      + coalesce(CAST(CASE WHEN NOT isnan(label_fee) THEN label_fee END AS DECIMAL(18,2)), 0)
      + coalesce(CAST(CASE WHEN NOT isnan(receiving) THEN receiving END AS DECIMAL(18,2)), 0)
      + coalesce(CAST(CASE WHEN NOT isnan(returns) THEN returns END AS DECIMAL(18,2)), 0)
      + coalesce(CAST(CASE WHEN NOT isnan(storage) THEN storage END AS DECIMAL(18,2)), 0)) AS extra
    FROM inv WHERE lower(type) IS DISTINCT FROM 'shipment order'
    GROUP BY store_code, period_start
),
j AS (
    SELECT k.store_code, k.period_start,
        CAST(coalesce(t.rev, 0) AS DECIMAL(18,2)) AS rev, CAST(coalesce(t.ship, 0) AS DECIMAL(18,2)) AS ship,
        CAST(coalesce(t.tax, 0) AS DECIMAL(18,2)) AS tax, coalesce(t.cogs, 0)::DOUBLE AS cogs,
        CAST(coalesce(t.order_ship, 0) AS DECIMAL(18,2)) AS order_ship,
        CAST(coalesce(e.extra, 0) AS DECIMAL(18,2)) AS extra,
        p.payment_processing_fee AS fee, p.starting_inventory AS start,
        CAST(coalesce(t.cases, 0) AS BIGINT) AS cases, CAST(coalesce(t.boxes, 0) AS BIGINT) AS boxes,
        CAST(coalesce(t.singles, 0) AS BIGINT) AS singles, CAST(coalesce(t.sold, 0) AS BIGINT) AS sold
    FROM keys k
    LEFT JOIN totals t ON k.store_code = t.store_code AND k.period_start = t.period_start
    LEFT JOIN extras e ON k.store_code = e.store_code AND k.period_start = e.period_start
    LEFT JOIN params p ON k.store_code = p.store_code AND k.period_start = p.period_start
)
SELECT store_code, period_start, rev AS Gross_Revenue, ship AS Shipping_Collected, tax AS Taxes_Collected,
    cogs AS COGS_Total, CAST(order_ship + fee + extra AS DECIMAL(18,2)) AS Shipping_Costs_Total,
    order_ship AS Shipping_Costs_Orders, extra AS "3PL_Extra_Costs", fee AS Payment_Processing_Fee,
    rev::DOUBLE + ship::DOUBLE - cogs - (order_ship + fee + extra)::DOUBLE AS Gross_Profit,
    CASE WHEN rev <> 0 AND (rev + ship) <> 0
         THEN (rev::DOUBLE + ship::DOUBLE - cogs - (order_ship + fee + extra)::DOUBLE) / (rev + ship)::DOUBLE END AS Gross_Margin,
    start AS Starting_Inventory_Bars, cases AS Cases_Sold_This_Week, boxes AS Boxes_Sold_This_Week,
    singles AS Bars_Sold_This_Week, sold AS Total_Inventory_Sold_Bars, start - sold AS Weekly_Ending_Inventory_Bars
FROM j
