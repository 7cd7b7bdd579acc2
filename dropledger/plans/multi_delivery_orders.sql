-- Orders with two or more distinct deliveries.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY delivery_id
      ORDER BY order_ts, delivery_ts, order_id, courier_id, address, sum, tip_sum, rate ASC NULLS LAST
    ) AS rn FROM deliveries
  ) WHERE rn = 1
)
SELECT order_id, CAST(count(DISTINCT delivery_id) AS BIGINT) AS deliveries,
  CAST(count(DISTINCT courier_id) AS BIGINT) AS couriers, CAST(sum(sum) AS DECIMAL(24,2)) AS total_sum
FROM d GROUP BY order_id HAVING count(DISTINCT delivery_id) >= 2
