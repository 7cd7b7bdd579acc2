-- Per order over deduplicated deliveries: first delivery's order_ts and courier,
-- delivery count, exact sums and the mean rating rounded half up.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY delivery_id
      ORDER BY order_ts, delivery_ts, order_id, courier_id, address, sum, tip_sum, rate ASC NULLS LAST
    ) AS rn FROM deliveries
  ) WHERE rn = 1
)
SELECT
  order_id,
  arg_min(order_ts, (order_ts, delivery_ts, delivery_id)) AS order_ts,
  arg_min(courier_id, (order_ts, delivery_ts, delivery_id)) AS courier_id,
  CAST(count(*) AS BIGINT) AS delivery_count,
  CAST(sum(sum) AS DECIMAL(14,2)) AS total_sum,
  CAST(sum(tip_sum) AS DECIMAL(14,2)) AS tip_sum,
  CAST(CASE WHEN count(rate) = 0 THEN NULL
            WHEN sum(rate) < 0 THEN -((-2 * sum(rate) + count(rate)) // (2 * count(rate)))
            ELSE (2 * sum(rate) + count(rate)) // (2 * count(rate)) END AS INTEGER) AS rate,
  CAST(count(rate) AS BIGINT) AS rate_count
FROM d
GROUP BY order_id
