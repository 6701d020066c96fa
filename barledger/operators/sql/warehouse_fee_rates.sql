-- Warehouse fees per shipped bar and week; the bars of an order count once a week, however many shipments carry them.
WITH i AS (
    SELECT DISTINCT invoice_file, row_no, store_code, period_start, store_order_number AS name,
           CASE WHEN NOT isnan(total_quantity) THEN trunc(total_quantity)::BIGINT * 7 END AS sample_bars,
           CAST(CASE WHEN NOT isnan(handling_fee) THEN handling_fee ELSE 0 END AS DECIMAL(18,2)) AS hf,
           CAST(CASE WHEN NOT isnan(total_shipping_cost) THEN total_shipping_cost ELSE 0 END AS DECIMAL(18,2)) AS sc,
           CAST(CASE WHEN NOT isnan(packaging) THEN packaging ELSE 0 END AS DECIMAL(18,2)) AS pk
    FROM invoice_charges WHERE type = 'Shipment Order'
), b AS (
    SELECT i.*, CASE WHEN i.name IS NULL THEN sample_bars ELSE h.bars END AS carried,
           row_number() OVER (PARTITION BY i.store_code, i.period_start, i.name ORDER BY invoice_file, row_no) AS part
    FROM i LEFT JOIN ({order_headers}) h ON h.store_code = i.store_code AND h.name = i.name
), w AS (
    SELECT store_code, period_start, count(*) AS shipments,
           sum(CASE WHEN name IS NULL OR part = 1 THEN carried END)::BIGINT AS bars, sum(hf) AS hf, sum(sc) AS sc, sum(pk) AS pk
    FROM b WHERE carried > 0 GROUP BY ALL
), c AS (
    SELECT store_code, period_start, shipments, bars, hf::DOUBLE / bars AS handling_per_bar, sc::DOUBLE / bars AS shipping_per_bar,
           pk::DOUBLE / bars AS packaging_per_bar, (hf + sc + pk)::DOUBLE / bars AS cost_per_bar FROM w
)
SELECT *, cost_per_bar - lag(cost_per_bar) OVER (PARTITION BY store_code ORDER BY period_start) AS change FROM c
