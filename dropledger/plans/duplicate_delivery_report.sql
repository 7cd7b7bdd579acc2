-- Deliveries staged more than once: copies and distinct versions.
SELECT delivery_id, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT (order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, sum, tip_sum)) AS BIGINT) AS versions
FROM deliveries GROUP BY delivery_id HAVING count(*) > 1
