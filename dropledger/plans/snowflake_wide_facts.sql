-- One wide row per sales fact: the order's courier key and dimension name, settlement month.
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
known AS (SELECT _id AS courier_key FROM couriers UNION SELECT object_id FROM courier_dim),
lk AS (
  SELECT * FROM o
  WHERE rate_count > 0 AND year(order_ts) BETWEEN 2022 AND 2499 AND total_sum >= 0 AND tip_sum >= 0
    AND courier_id IN (SELECT courier_key FROM known)
),
dim_first AS (SELECT object_id AS courier_key, arg_min(courier_name, id) AS courier_name FROM courier_dim GROUP BY object_id),
known_names AS (
  SELECT courier_key, courier_name FROM dim_first
  UNION ALL
  SELECT _id, min(name) FROM couriers WHERE _id NOT IN (SELECT courier_key FROM dim_first) GROUP BY _id
)
SELECT lk.order_id AS order_key, lk.courier_id AS courier_key, k.courier_name,
  CAST(year(order_ts) AS INTEGER) AS settlement_year, CAST(month(order_ts) AS INTEGER) AS settlement_month,
  CAST(total_sum AS DECIMAL(14,2)) AS total_sum, CAST(rate AS INTEGER) AS rate, CAST(tip_sum AS DECIMAL(14,2)) AS tip_sum
FROM lk JOIN known_names k ON lk.courier_id = k.courier_key
