-- Sample shipment descriptions, whether the keyword rule makes them sales-team send-outs, and counts.
WITH d AS (SELECT DISTINCT invoice_file, row_no, description, total_quantity FROM invoice_charges
           WHERE type = 'Shipment Order' AND store_order_number IS NULL)
SELECT description,
       coalesce(contains(lower(description), 'gtm') OR contains(lower(description), 'sales team')
                OR contains(lower(description), 'sales_team') OR contains(lower(description), 'marketing'), false)
           AS sales_team,
       count(*) AS rows,
       CAST(coalesce(sum(CASE WHEN NOT isnan(total_quantity) THEN trunc(total_quantity) END), 0) AS BIGINT) AS units
FROM d GROUP BY description
