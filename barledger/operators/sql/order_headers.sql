-- One row per order: first week, line count, units, bars, and header fields from the first line carrying them.
WITH lines AS (SELECT DISTINCT export_file, row_no, store_code, period_start, name, lineitem_quantity, paid_at,
                      source, financial_status, total FROM order_lines),
bars AS (SELECT store_code, order_ID AS name, sum(total_bars_sold) AS bars FROM ({orders_log})
         GROUP BY store_code, order_ID),
g AS (
    SELECT store_code, name, min(period_start) AS order_period, count(*) AS lines,
           CAST(coalesce(sum(CASE WHEN regexp_full_match(lineitem_quantity, '-?[0-9]+(\.[0-9]+)?')
                                  THEN CAST(regexp_extract(lineitem_quantity, '^(-?[0-9]+)', 1) AS BIGINT) END), 0)
                AS BIGINT) AS units,
           arg_min(paid_at, {'f': export_file, 'r': row_no}) FILTER (WHERE paid_at IS NOT NULL) AS paid_at,
           arg_min(source, {'f': export_file, 'r': row_no}) FILTER (WHERE source IS NOT NULL) AS source,
           arg_min(financial_status, {'f': export_file, 'r': row_no})
               FILTER (WHERE financial_status IS NOT NULL) AS financial_status,
           arg_min(total, {'f': export_file, 'r': row_no}) FILTER (WHERE total IS NOT NULL) AS total_text
    FROM lines GROUP BY store_code, name
)
SELECT g.store_code, g.name, order_period, lines, units, CAST(coalesce(b.bars, 0) AS BIGINT) AS bars,
       paid_at, source, financial_status,
       CASE WHEN regexp_full_match(total_text, '-?[0-9]+(\.[0-9]+)?') THEN CAST(total_text AS DECIMAL(18,2)) END AS total
FROM g LEFT JOIN bars b ON b.store_code = g.store_code AND b.name = g.name
