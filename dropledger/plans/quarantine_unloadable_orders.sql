-- Orders that cannot load, with the first failing reason.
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
known AS (SELECT _id AS courier_key FROM couriers UNION SELECT object_id FROM courier_dim)
SELECT order_id, courier_id, order_ts, reason FROM (
  SELECT o.*, CASE
    WHEN courier_id NOT IN (SELECT courier_key FROM known) THEN 'unknown_courier'
    WHEN year(order_ts) NOT BETWEEN 2022 AND 2499 THEN 'bad_year'
    WHEN rate_count = 0 THEN 'no_rating'
    WHEN total_sum < 0 OR tip_sum < 0 THEN 'negative_amount' END AS reason
  FROM o
) WHERE reason IS NOT NULL
