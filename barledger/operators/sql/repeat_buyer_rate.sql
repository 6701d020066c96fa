-- Buyers of each store-week and those who had ordered in an earlier week.
WITH placed AS (
    SELECT store_code, name, min(period_start) AS week FROM order_lines GROUP BY ALL
), bought AS (
    SELECT DISTINCT store_code, week, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS buyer
    FROM order_lines JOIN placed USING (store_code, name)
    WHERE regexp_matches(email, '\S')
)
SELECT store_code, week AS period_start, count(*) AS buyers, count(*) FILTER (earlier) AS repeat_buyers,
       count(*) FILTER (earlier) / count(*) AS repeat_rate
FROM (SELECT b.*, EXISTS (SELECT 1 FROM bought e WHERE e.store_code = b.store_code AND e.buyer = b.buyer AND e.week < b.week) AS earlier
      FROM bought b)
GROUP BY ALL
