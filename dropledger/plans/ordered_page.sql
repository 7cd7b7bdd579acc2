-- The first page (offset 0, limit 50) of staged deliveries in the stable page order.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY order_id, delivery_id, delivery_ts, order_ts, courier_id, address, sum,
                                          tip_sum, rate ASC NULLS FIRST) AS BIGINT) AS pos,
    order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, sum, tip_sum
  FROM deliveries
) WHERE pos BETWEEN 1 AND 50
