-- Order times carried by two or more distinct orders.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY delivery_id
      ORDER BY order_ts, delivery_ts, order_id, courier_id, address, sum, tip_sum, rate ASC NULLS LAST
    ) AS rn FROM deliveries
  ) WHERE rn = 1
),
o AS (
  SELECT order_id,
    arg_min(order_ts, (order_ts, delivery_ts, delivery_id)) AS order_ts,
    arg_min(courier_id, (order_ts, delivery_ts, delivery_id)) AS courier_id,
    count(*) AS delivery_count,
    sum(sum) AS total_sum, sum(tip_sum) AS tip_sum,
    CASE WHEN count(rate) = 0 THEN NULL
         WHEN sum(rate) < 0 THEN -((-2 * sum(rate) + count(rate)) // (2 * count(rate)))
         ELSE (2 * sum(rate) + count(rate)) // (2 * count(rate)) END AS rate,
    count(rate) AS rate_count
  FROM d GROUP BY order_id
)
SELECT order_ts, CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM o
GROUP BY order_ts HAVING count(DISTINCT order_id) >= 2
