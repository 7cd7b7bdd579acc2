-- Deliveries completed in another calendar month than their order.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY delivery_id
      ORDER BY order_ts, delivery_ts, order_id, courier_id, address, sum, tip_sum, rate ASC NULLS LAST
    ) AS rn FROM deliveries
  ) WHERE rn = 1
)
SELECT delivery_id, order_id,
  CAST(year(order_ts) AS INTEGER) AS order_year, CAST(month(order_ts) AS INTEGER) AS order_month,
  CAST(year(delivery_ts) AS INTEGER) AS delivery_year, CAST(month(delivery_ts) AS INTEGER) AS delivery_month
FROM d WHERE year(order_ts) <> year(delivery_ts) OR month(order_ts) <> month(delivery_ts)
