-- Distinct deliveries and orders per courier key.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY delivery_id
      ORDER BY order_ts, delivery_ts, order_id, courier_id, address, sum, tip_sum, rate ASC NULLS LAST
    ) AS rn FROM deliveries
  ) WHERE rn = 1
)
SELECT courier_id, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM d GROUP BY courier_id
