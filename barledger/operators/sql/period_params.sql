-- Typed weekly inputs per store and week.
SELECT store_code, period_start,
    CASE WHEN regexp_full_match(payment_processing_fee, '-?[0-9]+(\.[0-9]+)?')
         THEN CAST(payment_processing_fee AS DECIMAL(18,2)) END AS payment_processing_fee,
    CASE WHEN regexp_full_match(starting_inventory, '-?[0-9]+(\.[0-9]+)?')
         THEN CAST(regexp_extract(starting_inventory, '^(-?[0-9]+)', 1) AS BIGINT) END AS starting_inventory,
    coalesce(CASE WHEN regexp_full_match(pos_bars, '-?[0-9]+(\.[0-9]+)?')
         THEN CAST(regexp_extract(pos_bars, '^(-?[0-9]+)', 1) AS BIGINT) END, 0) AS pos_bars,
    coalesce(CASE WHEN regexp_full_match(tot_pos_bars, '-?[0-9]+(\.[0-9]+)?')
         THEN CAST(regexp_extract(tot_pos_bars, '^(-?[0-9]+)', 1) AS BIGINT) END, 0) AS tot_pos_bars
FROM (SELECT DISTINCT * FROM period_inputs)
