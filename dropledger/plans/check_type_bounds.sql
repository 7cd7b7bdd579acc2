-- Names longer than 50 code points and money beyond numeric(14,2).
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
