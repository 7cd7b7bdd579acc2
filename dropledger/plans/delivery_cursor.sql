-- The ingest cursor: latest staged delivery time cut to whole seconds.
SELECT max(delivery_ts) AS max_delivery_ts,
  coalesce(strftime(max(delivery_ts), '%Y-%m-%d %H:%M:%S'), '2022-06-01 00:00:00') AS cursor
FROM deliveries
