-- One row per row and declared range rule it breaks; NULL passes.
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
