-- Per courier and year: months, orders, order value and reward of the payout rows.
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
),
lo AS (
  SELECT * FROM o
  WHERE rate_count > 0 AND year(order_ts) BETWEEN 2022 AND 2499 AND total_sum >= 0 AND tip_sum >= 0
    AND courier_id IN (SELECT _id FROM couriers)
),
m AS (
  SELECT courier_id,
    CAST(year(order_ts) AS INTEGER) AS settlement_year, CAST(month(order_ts) AS INTEGER) AS settlement_month,
    CAST(count(*) AS BIGINT) AS n, sum(total_sum) AS t, sum(tip_sum) AS p, CAST(sum(rate) AS BIGINT) AS s,
    CAST(sum(delivery_count) AS BIGINT) AS deliveries_count,
    sum(greatest(total_sum * 0.05, 100.00)) AS po0, sum(greatest(total_sum * 0.07, 150.00)) AS po1,
    sum(greatest(total_sum * 0.08, 175.00)) AS po2, sum(greatest(total_sum * 0.10, 200.00)) AS po3
  FROM lo GROUP BY ALL
), tiered AS (
  SELECT *,
    CASE WHEN s < 4 * n THEN 0 WHEN 2 * s < 9 * n THEN 1 WHEN 10 * s < 49 * n THEN 2 ELSE 3 END AS tier
  FROM m
), pay AS (
  SELECT *,
    CASE tier WHEN 0 THEN 0.05 WHEN 1 THEN 0.07 WHEN 2 THEN 0.08 ELSE 0.10 END AS share,
    CASE tier WHEN 0 THEN 5 WHEN 1 THEN 7 WHEN 2 THEN 8 ELSE 10 END AS share_pct,
    CAST(CASE tier WHEN 0 THEN 100 WHEN 1 THEN 150 WHEN 2 THEN 175 ELSE 200 END AS DECIMAL(14,2)) AS minimum,
    CASE tier WHEN 0 THEN po0 WHEN 1 THEN po1 WHEN 2 THEN po2 ELSE po3 END AS per_order_payout
  FROM tiered
),
names AS (SELECT _id, min(name) AS courier_name FROM couriers GROUP BY _id),
payout_rows AS (
SELECT pay.courier_id, names.courier_name, settlement_year, settlement_month,
  n AS orders_count,
  CAST(t AS DECIMAL(14,2)) AS orders_total_sum,
  CAST(CAST(CASE WHEN s < 0 THEN -((-200 * s + n) // (2 * n)) ELSE (200 * s + n) // (2 * n) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS rate_avg,
  CAST(t * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
  CAST(greatest(t * share, minimum) AS DECIMAL(14,2)) AS courier_order_sum,
  CAST(p AS DECIMAL(14,2)) AS courier_tips_sum,
  CAST(greatest(t * share, minimum) + p * 0.95 AS DECIMAL(14,2)) AS courier_reward_sum
FROM pay JOIN names ON pay.courier_id = names._id
WHERE length(names.courier_name) <= 50
)
SELECT courier_id, settlement_year, min(courier_name) AS courier_name, CAST(count(*) AS BIGINT) AS months,
  CAST(sum(orders_count) AS BIGINT) AS orders_count,
  CAST(sum(orders_total_sum) AS DECIMAL(24,2)) AS orders_total_sum,
  CAST(sum(courier_reward_sum) AS DECIMAL(24,2)) AS courier_reward_sum
FROM payout_rows GROUP BY courier_id, settlement_year
