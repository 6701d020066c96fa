-- Free-sample recipients per store and month of first sample, and those with an order paid on a later date.
WITH r AS (
    SELECT s.store_code, lower(regexp_replace(recipient_email, '^\s+|\s+$', '', 'g')) AS email,
           min(coalesce(CAST(order_date[1:10] AS DATE), period_start)) AS first_sent
    FROM ({ledger_samples}) s JOIN sample_recipients r ON r.store_code = s.store_code AND r.order_code = s.order_ID
    WHERE source = 'free_sample' AND regexp_matches(recipient_email, '\S') GROUP BY ALL
), b AS (
    SELECT o.store_code, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, CAST(h.paid_at[1:10] AS DATE) AS paid
    FROM order_lines o JOIN ({order_headers}) h ON h.store_code = o.store_code AND h.name = o.name WHERE h.paid_at IS NOT NULL
), f AS (
    SELECT *, (SELECT min(paid) FROM b WHERE b.store_code = r.store_code AND b.email = r.email AND paid > first_sent) AS paid FROM r
)
SELECT store_code, date_trunc('month', first_sent)::DATE AS month, count(*) AS recipients, count(paid) AS converted,
       count(paid) / count(*) AS conversion_rate, avg(paid - first_sent) AS avg_days
FROM f GROUP BY ALL
