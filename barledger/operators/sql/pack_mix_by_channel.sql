-- Packs sold per store, week and channel; an order's lines share its first named source.
WITH lines AS (
    SELECT DISTINCT export_file, row_no, store_code, period_start, name, source, lineitem_quantity, lineitem_price
    FROM order_lines
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(lineitem_quantity, '-?[0-9]+(\.[0-9]+)?')
             THEN CAST(regexp_extract(lineitem_quantity, '^(-?[0-9]+)', 1) AS BIGINT) END AS q,
        CASE WHEN regexp_full_match(lineitem_price, '-?[0-9]+(\.[0-9]+)?') THEN CAST(lineitem_price AS DOUBLE) END AS p,
        first_value(source IGNORE NULLS) OVER (PARTITION BY store_code, period_start, name ORDER BY export_file, row_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS channel
    FROM lines
), packs AS (
    SELECT store_code, period_start, channel,
        CAST(coalesce(sum(q) FILTER (p < 6.5), 0) AS BIGINT) AS bars,
        CAST(coalesce(sum(q) FILTER (p > 20 AND p < 100), 0) AS BIGINT) AS boxes,
        CAST(coalesce(sum(q) FILTER (p > 250 AND p < 500), 0) AS BIGINT) AS cases
    FROM typed GROUP BY ALL
)
SELECT *, bars / nullif(bars + boxes + cases, 0) AS bar_share, boxes / nullif(bars + boxes + cases, 0) AS box_share,
       cases / nullif(bars + boxes + cases, 0) AS case_share
FROM packs
