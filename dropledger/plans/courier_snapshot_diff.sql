-- Couriers added, removed or renamed between the two latest complete batches.
WITH pg AS (
  SELECT *, CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status <> 200 THEN 'http_error'
    WHEN body IS NULL THEN 'bad_json' WHEN NOT json_valid(body) THEN 'bad_json'
    WHEN json_type(CASE WHEN json_valid(body) THEN body END) <> 'ARRAY' THEN 'bad_json' END AS page_reason
  FROM feed_pages
),
idx AS (
  SELECT page_id, feed, batch_id, page_no, fetched_at, body,
    unnest(range(json_array_length(CASE WHEN page_reason IS NULL THEN body END)::BIGINT)) AS i
  FROM pg WHERE page_reason IS NULL
), el AS (
  SELECT page_id, feed, batch_id, page_no, fetched_at, CAST(i AS INTEGER) AS record_no,
    json_extract(body, '$[' || i || ']') AS e
  FROM idx
), rec AS (
  SELECT *, json_type(e) = 'OBJECT' AS is_object,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_keys(e) ELSE CAST([] AS VARCHAR[]) END AS keys
  FROM el
),
chk AS (
  SELECT *, CASE
    WHEN NOT is_object THEN 'not_object'
    WHEN feed IN ('couriers', 'restaurants') AND (NOT list_contains(keys, '_id') OR NOT list_contains(keys, 'name')) THEN 'missing_key'
    WHEN feed = 'deliveries' AND (NOT list_contains(keys, 'order_id') OR NOT list_contains(keys, 'order_ts') OR NOT list_contains(keys, 'delivery_id') OR NOT list_contains(keys, 'courier_id') OR NOT list_contains(keys, 'address') OR NOT list_contains(keys, 'delivery_ts')) THEN 'missing_key'
    WHEN feed IN ('couriers', 'restaurants') AND (json_type(e, '$."_id"') = 'NULL' OR json_type(e, '$."name"') = 'NULL') THEN 'null_value'
    WHEN feed = 'deliveries' AND (json_type(e, '$."order_id"') = 'NULL' OR json_type(e, '$."order_ts"') = 'NULL' OR json_type(e, '$."delivery_id"') = 'NULL' OR json_type(e, '$."courier_id"') = 'NULL' OR json_type(e, '$."address"') = 'NULL' OR json_type(e, '$."delivery_ts"') = 'NULL' OR json_type(e, '$."sum"') = 'NULL' OR json_type(e, '$."tip_sum"') = 'NULL') THEN 'null_value'
    WHEN feed IN ('couriers', 'restaurants') AND json_type(e, '$."_id"') <> 'VARCHAR' THEN 'bad_value'
    WHEN feed = 'deliveries' AND (json_type(e, '$."order_id"') <> 'VARCHAR' OR json_type(e, '$."delivery_id"') <> 'VARCHAR' OR json_type(e, '$."courier_id"') <> 'VARCHAR' OR json_type(e, '$."address"') <> 'VARCHAR' OR NOT (json_type(e, '$."order_ts"') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$."order_ts"'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') AND TRY_CAST(replace(json_extract_string(e, '$."order_ts"'), 'T', ' ') AS TIMESTAMP) IS NOT NULL) OR NOT (json_type(e, '$."delivery_ts"') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$."delivery_ts"'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') AND TRY_CAST(replace(json_extract_string(e, '$."delivery_ts"'), 'T', ' ') AS TIMESTAMP) IS NOT NULL) OR (list_contains(keys, 'rate') AND json_type(e, '$."rate"') <> 'NULL' AND NOT (json_type(e, '$."rate"') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(e, '$."rate"') AS INTEGER) IS NOT NULL)) OR (list_contains(keys, 'sum') AND NOT (json_type(e, '$."sum"') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') AND regexp_full_match(json_extract_string(e, '$."sum"'), '-?\d+(\.\d{1,2})?') AND abs(TRY_CAST(json_extract_string(e, '$."sum"') AS DECIMAL(38,2))) < 1000000000000)) OR (list_contains(keys, 'tip_sum') AND NOT (json_type(e, '$."tip_sum"') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') AND regexp_full_match(json_extract_string(e, '$."tip_sum"'), '-?\d+(\.\d{1,2})?') AND abs(TRY_CAST(json_extract_string(e, '$."tip_sum"') AS DECIMAL(38,2))) < 1000000000000))) THEN 'bad_value'
  END AS reason,
  CASE WHEN feed = 'deliveries' THEN ['order_id', 'order_ts', 'delivery_id', 'courier_id', 'address', 'delivery_ts', 'rate', 'sum', 'tip_sum']
       ELSE ['_id', 'name'] END AS declared
  FROM rec
),
dec AS (
  SELECT page_id, record_no, feed, batch_id, fetched_at,
    CASE WHEN feed IN ('couriers', 'restaurants') AND json_type(e, '$."_id"') = 'VARCHAR' THEN json_extract_string(e, '$."_id"') END AS _id,
    CASE WHEN feed IN ('couriers', 'restaurants') AND json_type(e, '$."name"') = 'VARCHAR' THEN json_extract_string(e, '$."name"') END AS name,
    CASE WHEN feed = 'deliveries' THEN json_extract_string(e, '$."order_id"') END AS order_id,
    CASE WHEN feed = 'deliveries' THEN CASE WHEN json_type(e, '$."order_ts"') = 'VARCHAR' THEN TRY_CAST(replace(json_extract_string(e, '$."order_ts"'), 'T', ' ') AS TIMESTAMP) END END AS order_ts,
    CASE WHEN feed = 'deliveries' THEN json_extract_string(e, '$."delivery_id"') END AS delivery_id,
    CASE WHEN feed = 'deliveries' THEN json_extract_string(e, '$."courier_id"') END AS courier_id,
    CASE WHEN feed = 'deliveries' THEN json_extract_string(e, '$."address"') END AS address,
    CASE WHEN feed = 'deliveries' THEN CASE WHEN json_type(e, '$."delivery_ts"') = 'VARCHAR' THEN TRY_CAST(replace(json_extract_string(e, '$."delivery_ts"'), 'T', ' ') AS TIMESTAMP) END END AS delivery_ts,
    CASE WHEN feed = 'deliveries' AND json_type(e, '$."rate"') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(e, '$."rate"') AS INTEGER) END AS rate,
    CASE WHEN feed = 'deliveries' THEN CASE WHEN list_contains(keys, 'sum') THEN CAST(json_extract_string(e, '$."sum"') AS DECIMAL(14,2)) ELSE 0.00 END END AS sum,
    CASE WHEN feed = 'deliveries' THEN CASE WHEN list_contains(keys, 'tip_sum') THEN CAST(json_extract_string(e, '$."tip_sum"') AS DECIMAL(14,2)) ELSE 0.00 END END AS tip_sum
  FROM chk WHERE reason IS NULL
),
summary AS (
  SELECT pg.page_id, pg.feed, pg.batch_id, pg.page_no, pg.fetched_at,
    coalesce(pg.page_reason, CASE WHEN coalesce(b.bad, 0) > 0 THEN 'bad_record' END) AS reason,
    CAST(CASE WHEN pg.page_reason IS NULL THEN coalesce(b.bad, 0) ELSE 0 END AS BIGINT) AS bad_records,
    CAST(coalesce(b.objects, 0) AS BIGINT) AS objects
  FROM pg LEFT JOIN (
    SELECT page_id, count(*) FILTER (WHERE reason IS NOT NULL) AS bad, count(*) FILTER (WHERE is_object) AS objects
    FROM chk GROUP BY page_id
  ) b ON pg.page_id = b.page_id
),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, batch_id, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM summary
  ) WHERE rn = 1
),
status AS (
  SELECT feed, batch_id, CAST(count(DISTINCT page_no) AS BIGINT) AS pages,
    CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected_pages,
    CAST(coalesce(sum(objects) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS records
  FROM last GROUP BY feed, batch_id
), status2 AS (
  SELECT *, rejected_pages = 0 AND records > 0 AS complete FROM status
), chosen_batch AS (
  SELECT feed, max(batch_id) AS batch_id FROM status2 WHERE complete AND feed IN ('couriers', 'restaurants') GROUP BY feed
),
top2 AS (
  SELECT batch_id, row_number() OVER (ORDER BY batch_id DESC) AS r FROM status2 WHERE feed = 'couriers' AND complete
  QUALIFY r <= 2
),
snap AS (
  SELECT t.r, d._id, min(d.name) AS name FROM dec d
  JOIN last l ON d.page_id = l.page_id AND l.reason IS NULL
  JOIN top2 t ON l.batch_id = t.batch_id
  WHERE d.feed = 'couriers' GROUP BY t.r, d._id
)
SELECT * FROM (
  SELECT coalesce(o._id, n._id) AS _id,
    CASE WHEN o._id IS NULL THEN 'added' WHEN n._id IS NULL THEN 'removed' WHEN o.name <> n.name THEN 'renamed' END AS change,
    o.name AS old_name, n.name AS new_name
  FROM (SELECT * FROM snap WHERE r = 2) o FULL OUTER JOIN (SELECT * FROM snap WHERE r = 1) n ON o._id = n._id
  WHERE (SELECT count(*) FROM top2) = 2
) WHERE change IS NOT NULL
