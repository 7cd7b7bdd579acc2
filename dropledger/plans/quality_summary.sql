-- Violation counts per table and rule across every declared check.
WITH nn AS (
SELECT 'deliveries' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE "order_id" IS NULL) AS BIGINT) AS null_rows FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'order_ts' AS column_name, CAST(count(*) FILTER (WHERE "order_ts" IS NULL) AS BIGINT) AS null_rows FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'delivery_id' AS column_name, CAST(count(*) FILTER (WHERE "delivery_id" IS NULL) AS BIGINT) AS null_rows FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'courier_id' AS column_name, CAST(count(*) FILTER (WHERE "courier_id" IS NULL) AS BIGINT) AS null_rows FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'address' AS column_name, CAST(count(*) FILTER (WHERE "address" IS NULL) AS BIGINT) AS null_rows FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'delivery_ts' AS column_name, CAST(count(*) FILTER (WHERE "delivery_ts" IS NULL) AS BIGINT) AS null_rows FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'sum' AS column_name, CAST(count(*) FILTER (WHERE "sum" IS NULL) AS BIGINT) AS null_rows FROM deliveries
UNION ALL
SELECT 'deliveries' AS table_name, 'tip_sum' AS column_name, CAST(count(*) FILTER (WHERE "tip_sum" IS NULL) AS BIGINT) AS null_rows FROM deliveries
UNION ALL
SELECT 'couriers' AS table_name, '_id' AS column_name, CAST(count(*) FILTER (WHERE "_id" IS NULL) AS BIGINT) AS null_rows FROM couriers
UNION ALL
SELECT 'couriers' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE "name" IS NULL) AS BIGINT) AS null_rows FROM couriers
UNION ALL
SELECT 'restaurants' AS table_name, '_id' AS column_name, CAST(count(*) FILTER (WHERE "_id" IS NULL) AS BIGINT) AS null_rows FROM restaurants
UNION ALL
SELECT 'restaurants' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE "name" IS NULL) AS BIGINT) AS null_rows FROM restaurants
UNION ALL
SELECT 'courier_dim' AS table_name, 'id' AS column_name, CAST(count(*) FILTER (WHERE "id" IS NULL) AS BIGINT) AS null_rows FROM courier_dim
UNION ALL
SELECT 'courier_dim' AS table_name, 'object_id' AS column_name, CAST(count(*) FILTER (WHERE "object_id" IS NULL) AS BIGINT) AS null_rows FROM courier_dim
UNION ALL
SELECT 'courier_dim' AS table_name, 'courier_name' AS column_name, CAST(count(*) FILTER (WHERE "courier_name" IS NULL) AS BIGINT) AS null_rows FROM courier_dim
UNION ALL
SELECT 'courier_ledger' AS table_name, 'id' AS column_name, CAST(count(*) FILTER (WHERE "id" IS NULL) AS BIGINT) AS null_rows FROM courier_ledger
UNION ALL
SELECT 'courier_ledger' AS table_name, 'courier_id' AS column_name, CAST(count(*) FILTER (WHERE "courier_id" IS NULL) AS BIGINT) AS null_rows FROM courier_ledger
UNION ALL
SELECT 'courier_ledger' AS table_name, 'courier_name' AS column_name, CAST(count(*) FILTER (WHERE "courier_name" IS NULL) AS BIGINT) AS null_rows FROM courier_ledger
UNION ALL
SELECT 'courier_ledger' AS table_name, 'settlement_year' AS column_name, CAST(count(*) FILTER (WHERE "settlement_year" IS NULL) AS BIGINT) AS null_rows FROM courier_ledger
UNION ALL
SELECT 'courier_ledger' AS table_name, 'settlement_month' AS column_name, CAST(count(*) FILTER (WHERE "settlement_month" IS NULL) AS BIGINT) AS null_rows FROM courier_ledger
UNION ALL
SELECT 'courier_ledger' AS table_name, 'orders_count' AS column_name, CAST(count(*) FILTER (WHERE "orders_count" IS NULL) AS BIGINT) AS null_rows FROM courier_ledger
UNION ALL
SELECT 'courier_ledger' AS table_name, 'orders_total_sum' AS column_name, CAST(count(*) FILTER (WHERE "orders_total_sum" IS NULL) AS BIGINT) AS null_rows FROM courier_ledger
UNION ALL
SELECT 'courier_ledger' AS table_name, 'rate_avg' AS column_name, CAST(count(*) FILTER (WHERE "rate_avg" IS NULL) AS BIGINT) AS null_rows FROM courier_ledger
UNION ALL
SELECT 'courier_ledger' AS table_name, 'order_processing_fee' AS column_name, CAST(count(*) FILTER (WHERE "order_processing_fee" IS NULL) AS BIGINT) AS null_rows FROM courier_ledger
UNION ALL
SELECT 'courier_ledger' AS table_name, 'courier_order_sum' AS column_name, CAST(count(*) FILTER (WHERE "courier_order_sum" IS NULL) AS BIGINT) AS null_rows FROM courier_ledger
UNION ALL
SELECT 'courier_ledger' AS table_name, 'courier_tips_sum' AS column_name, CAST(count(*) FILTER (WHERE "courier_tips_sum" IS NULL) AS BIGINT) AS null_rows FROM courier_ledger
UNION ALL
SELECT 'courier_ledger' AS table_name, 'courier_reward_sum' AS column_name, CAST(count(*) FILTER (WHERE "courier_reward_sum" IS NULL) AS BIGINT) AS null_rows FROM courier_ledger
),
rng AS (
SELECT 'deliveries' AS table_name, 'sum_nonnegative' AS rule, delivery_id AS row_key FROM deliveries WHERE sum < 0
UNION ALL
SELECT 'deliveries', 'tip_sum_nonnegative', delivery_id FROM deliveries WHERE tip_sum < 0
UNION ALL
SELECT 'deliveries', 'rate_nonnegative', delivery_id FROM deliveries WHERE rate < 0
UNION ALL
SELECT 'deliveries', 'order_year', delivery_id FROM deliveries WHERE year(order_ts) NOT BETWEEN 2022 AND 2499
UNION ALL
SELECT 'courier_ledger', 'orders_count_nonnegative', CAST(id AS VARCHAR) FROM courier_ledger WHERE orders_count < 0
UNION ALL
SELECT 'courier_ledger', 'orders_total_sum_nonnegative', CAST(id AS VARCHAR) FROM courier_ledger WHERE orders_total_sum < 0
UNION ALL
SELECT 'courier_ledger', 'rate_avg_nonnegative', CAST(id AS VARCHAR) FROM courier_ledger WHERE rate_avg < 0
UNION ALL
SELECT 'courier_ledger', 'order_processing_fee_nonnegative', CAST(id AS VARCHAR) FROM courier_ledger WHERE order_processing_fee < 0
UNION ALL
SELECT 'courier_ledger', 'courier_order_sum_nonnegative', CAST(id AS VARCHAR) FROM courier_ledger WHERE courier_order_sum < 0
UNION ALL
SELECT 'courier_ledger', 'courier_tips_sum_nonnegative', CAST(id AS VARCHAR) FROM courier_ledger WHERE courier_tips_sum < 0
UNION ALL
SELECT 'courier_ledger', 'courier_reward_sum_nonnegative', CAST(id AS VARCHAR) FROM courier_ledger WHERE courier_reward_sum < 0
UNION ALL
SELECT 'courier_ledger', 'settlement_year', CAST(id AS VARCHAR) FROM courier_ledger WHERE settlement_year NOT BETWEEN 2022 AND 2499
UNION ALL
SELECT 'courier_ledger', 'settlement_month', CAST(id AS VARCHAR) FROM courier_ledger WHERE settlement_month NOT BETWEEN 1 AND 12
),
uq AS (
SELECT 'couriers' AS table_name, '_id' AS key_name, CAST(_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (_id, name)) AS BIGINT) AS versions
FROM couriers GROUP BY _id HAVING count(*) > 1
UNION ALL
SELECT 'restaurants' AS table_name, '_id' AS key_name, CAST(_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (_id, name)) AS BIGINT) AS versions
FROM restaurants GROUP BY _id HAVING count(*) > 1
UNION ALL
SELECT 'deliveries' AS table_name, 'delivery_id' AS key_name, CAST(delivery_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, sum, tip_sum)) AS BIGINT) AS versions
FROM deliveries GROUP BY delivery_id HAVING count(*) > 1
UNION ALL
SELECT 'courier_dim' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (id, object_id, courier_name)) AS BIGINT) AS versions
FROM courier_dim GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'courier_dim' AS table_name, 'object_id' AS key_name, CAST(object_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (id, object_id, courier_name)) AS BIGINT) AS versions
FROM courier_dim GROUP BY object_id HAVING count(*) > 1
UNION ALL
SELECT 'courier_ledger' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (id, courier_id, courier_name, settlement_year, settlement_month, orders_count, orders_total_sum, rate_avg, order_processing_fee, courier_order_sum, courier_tips_sum, courier_reward_sum)) AS BIGINT) AS versions
FROM courier_ledger GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'courier_ledger' AS table_name, 'courier_id,settlement_year,settlement_month' AS key_name, concat_ws('|', CAST(courier_id AS VARCHAR), CAST(settlement_year AS VARCHAR), CAST(settlement_month AS VARCHAR)) AS key_value, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (id, courier_id, courier_name, settlement_year, settlement_month, orders_count, orders_total_sum, rate_avg, order_processing_fee, courier_order_sum, courier_tips_sum, courier_reward_sum)) AS BIGINT) AS versions
FROM courier_ledger GROUP BY courier_id, settlement_year, settlement_month HAVING count(*) > 1
),
fk AS (
SELECT 'deliveries.courier_id->couriers._id' AS relation, courier_id AS child_value, CAST(count(*) AS BIGINT) AS rows
FROM deliveries WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT _id FROM couriers WHERE _id IS NOT NULL)
GROUP BY courier_id
UNION ALL
SELECT 'courier_ledger.courier_id->courier_dim.id', CAST(courier_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM courier_ledger WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT id FROM courier_dim WHERE id IS NOT NULL)
GROUP BY courier_id
),
tb AS (
SELECT 'couriers' AS table_name, 'name' AS column_name, _id AS row_key, CAST(length(name) AS INTEGER) AS length FROM couriers WHERE length(name) > 50
UNION ALL
SELECT 'courier_dim', 'courier_name', CAST(id AS VARCHAR), CAST(length(courier_name) AS INTEGER) FROM courier_dim WHERE length(courier_name) > 50
UNION ALL
SELECT 'courier_ledger', 'courier_name', CAST(id AS VARCHAR), CAST(length(courier_name) AS INTEGER) FROM courier_ledger WHERE length(courier_name) > 50
UNION ALL
SELECT 'deliveries', 'sum', delivery_id, CAST(NULL AS INTEGER) FROM deliveries WHERE abs(sum) >= 1000000000000
UNION ALL
SELECT 'deliveries', 'tip_sum', delivery_id, CAST(NULL AS INTEGER) FROM deliveries WHERE abs(tip_sum) >= 1000000000000
UNION ALL
SELECT 'courier_ledger', 'orders_total_sum', CAST(id AS VARCHAR), CAST(NULL AS INTEGER) FROM courier_ledger WHERE abs(orders_total_sum) >= 1000000000000
UNION ALL
SELECT 'courier_ledger', 'rate_avg', CAST(id AS VARCHAR), CAST(NULL AS INTEGER) FROM courier_ledger WHERE abs(rate_avg) >= 1000000000000
UNION ALL
SELECT 'courier_ledger', 'order_processing_fee', CAST(id AS VARCHAR), CAST(NULL AS INTEGER) FROM courier_ledger WHERE abs(order_processing_fee) >= 1000000000000
UNION ALL
SELECT 'courier_ledger', 'courier_order_sum', CAST(id AS VARCHAR), CAST(NULL AS INTEGER) FROM courier_ledger WHERE abs(courier_order_sum) >= 1000000000000
UNION ALL
SELECT 'courier_ledger', 'courier_tips_sum', CAST(id AS VARCHAR), CAST(NULL AS INTEGER) FROM courier_ledger WHERE abs(courier_tips_sum) >= 1000000000000
UNION ALL
SELECT 'courier_ledger', 'courier_reward_sum', CAST(id AS VARCHAR), CAST(NULL AS INTEGER) FROM courier_ledger WHERE abs(courier_reward_sum) >= 1000000000000
)
SELECT * FROM (
  SELECT table_name, 'not_null:' || column_name AS rule, null_rows AS violations FROM nn
  UNION ALL SELECT table_name, rule, CAST(count(*) AS BIGINT) FROM rng GROUP BY ALL
  UNION ALL SELECT table_name, 'unique:' || key_name, CAST(sum(rows) AS BIGINT) FROM uq GROUP BY ALL
  UNION ALL SELECT split_part(relation, '.', 1), 'fk:' || relation, CAST(sum(rows) AS BIGINT) FROM fk GROUP BY ALL
  UNION ALL SELECT table_name, CASE WHEN length IS NOT NULL THEN 'max_length:' ELSE 'money_bound:' END || column_name,
                   CAST(count(*) AS BIGINT) FROM tb GROUP BY ALL
) WHERE violations > 0
