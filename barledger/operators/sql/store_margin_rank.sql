-- Each week's ten stores with the highest gross margin, ties by store code.
SELECT period_start, CAST(rank AS INTEGER) AS rank, store_code, Gross_Margin, Gross_Profit
FROM (SELECT period_start, store_code, Gross_Margin, Gross_Profit,
             row_number() OVER (PARTITION BY period_start ORDER BY Gross_Margin DESC, store_code ASC) AS rank
      FROM ({period_summary}) WHERE Gross_Margin IS NOT NULL)
WHERE rank <= 10
