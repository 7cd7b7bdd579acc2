-- Per cohort (month of an address's first order) and months since: addresses and orders that month.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY delivery_id
      ORDER BY order_ts, delivery_ts, order_id, courier_id, address, sum, tip_sum, rate ASC NULLS LAST
    ) AS rn FROM deliveries
  ) WHERE rn = 1
),
v AS (SELECT *, year(order_ts) * 12 + month(order_ts) - 1 AS m FROM d),
c AS (SELECT address, min(m) AS cohort FROM v GROUP BY address),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT
  CAST(cohort // 12 AS INTEGER) AS cohort_year,
  CAST(cohort % 12 + 1 AS INTEGER) AS cohort_month,
  CAST(m - cohort AS INTEGER) AS months_since,
  any_value(cohort_size) AS cohort_size,
  count(DISTINCT address) AS addresses,
  count(DISTINCT order_id) AS orders,
  CAST(sum(sum) AS DECIMAL(24,2)) AS total_sum
FROM v JOIN c USING (address) JOIN s USING (cohort)
GROUP BY cohort, m
