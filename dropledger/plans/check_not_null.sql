-- NULL count of every required column, zero counts included.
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
