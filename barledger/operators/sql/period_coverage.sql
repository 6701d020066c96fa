-- Per store-week: distinct export rows, distinct invoice rows, whether typed inputs exist, and completeness.
WITH o AS (SELECT store_code, period_start, count(DISTINCT (export_file, row_no)) AS n
           FROM order_lines GROUP BY store_code, period_start),
i AS (SELECT store_code, period_start, count(DISTINCT (invoice_file, row_no)) AS n
      FROM invoice_charges GROUP BY store_code, period_start),
p AS (SELECT DISTINCT store_code, period_start FROM period_inputs),
k AS (SELECT store_code, period_start FROM o UNION SELECT store_code, period_start FROM i
      UNION SELECT store_code, period_start FROM p)
SELECT k.store_code, k.period_start, coalesce(o.n, 0) AS order_rows, coalesce(i.n, 0) AS invoice_rows,
       p.store_code IS NOT NULL AS has_inputs,
       coalesce(o.n, 0) > 0 AND coalesce(i.n, 0) > 0 AND p.store_code IS NOT NULL AS complete
FROM k
LEFT JOIN o ON o.store_code = k.store_code AND o.period_start = k.period_start
LEFT JOIN i ON i.store_code = k.store_code AND i.period_start = k.period_start
LEFT JOIN p ON p.store_code = k.store_code AND p.period_start = k.period_start
