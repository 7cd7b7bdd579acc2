-- One row per delivery_id: the version first by order_ts, delivery_ts, order_id,
-- courier_id, address, sum, tip_sum, then rate with NULLs last.
SELECT order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, sum, tip_sum
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY delivery_id
    ORDER BY order_ts, delivery_ts, order_id, courier_id, address, sum, tip_sum, rate ASC NULLS LAST
  ) AS rn
  FROM deliveries
) WHERE rn = 1
