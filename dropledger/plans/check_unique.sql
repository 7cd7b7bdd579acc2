-- Key values found in more than one row, with rows and distinct full versions.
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
