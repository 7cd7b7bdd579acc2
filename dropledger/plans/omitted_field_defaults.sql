-- Accepted delivery records whose amount or tip key was omitted.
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
)
SELECT page_id, record_no, 'sum' AS field_name, json_extract_string(e, '$."delivery_id"') AS delivery_id FROM chk
WHERE reason IS NULL AND feed = 'deliveries' AND NOT list_contains(keys, 'sum')
UNION ALL
SELECT page_id, record_no, 'tip_sum', json_extract_string(e, '$."delivery_id"') FROM chk
WHERE reason IS NULL AND feed = 'deliveries' AND NOT list_contains(keys, 'tip_sum')
