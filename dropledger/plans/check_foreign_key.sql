-- Child key values without a parent row.
SELECT 'deliveries.courier_id->couriers._id' AS relation, courier_id AS child_value, CAST(count(*) AS BIGINT) AS rows
FROM deliveries WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT _id FROM couriers WHERE _id IS NOT NULL)
GROUP BY courier_id
UNION ALL
SELECT 'courier_ledger.courier_id->courier_dim.id', CAST(courier_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM courier_ledger WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT id FROM courier_dim WHERE id IS NOT NULL)
GROUP BY courier_id
