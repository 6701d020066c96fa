-- Per store and week from its first to its last order week: new, shipped and still open orders.
WITH orders AS (SELECT store_code, name, min(period_start) AS order_period FROM order_lines GROUP BY store_code, name),
ships AS (SELECT store_code, store_order_number AS name, min(period_start) AS ship_period FROM invoice_charges
          WHERE type = 'Shipment Order' AND store_order_number IS NOT NULL GROUP BY store_code, store_order_number),
o AS (SELECT o.store_code, o.order_period, s.ship_period FROM orders o
      LEFT JOIN ships s ON s.store_code = o.store_code AND s.name = o.name),
weeks AS (SELECT store_code, CAST(unnest(generate_series(min(order_period), max(order_period), INTERVAL 7 DAY)) AS DATE)
                 AS period_start
          FROM o GROUP BY store_code)
SELECT w.store_code, w.period_start,
       count(*) FILTER (WHERE o.order_period = w.period_start) AS new_orders,
       count(*) FILTER (WHERE o.ship_period = w.period_start) AS shipped,
       count(*) FILTER (WHERE o.order_period <= w.period_start
                           AND (o.ship_period IS NULL OR o.ship_period > w.period_start)) AS open_orders
FROM weeks w JOIN o ON o.store_code = w.store_code
GROUP BY w.store_code, w.period_start
