-- Deliveries under way per clock hour. The most at one moment are under way when one of them starts.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY delivery_id
      ORDER BY order_ts, delivery_ts, order_id, courier_id, address, sum, tip_sum, rate ASC NULLS LAST
    ) AS rn FROM deliveries
  ) WHERE rn = 1
),
b AS (
  SELECT *, unnest(generate_series(date_trunc('hour', order_ts), date_trunc('hour', delivery_ts), INTERVAL 1 HOUR)) AS hour_start
  FROM d WHERE delivery_ts >= order_ts
),
p AS (
  SELECT a.hour_start, a.at, count(*) AS n
  FROM (SELECT DISTINCT hour_start, greatest(order_ts, hour_start) AS at FROM b) a
  JOIN b ON a.hour_start = b.hour_start AND a.at BETWEEN b.order_ts AND b.delivery_ts
  GROUP BY a.hour_start, a.at
)
SELECT
  hour_start,
  count(DISTINCT CASE WHEN order_ts >= hour_start THEN order_id END) AS orders_placed,
  count(*) AS deliveries,
  any_value(peak) AS peak,
  count(DISTINCT courier_id) AS couriers
FROM b JOIN (SELECT hour_start, max(n) AS peak FROM p GROUP BY hour_start) USING (hour_start)
GROUP BY hour_start
