-- Courier and restaurant records as received, last fetch per page, non-objects skipped.
WITH pg AS (
  SELECT *, CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status <> 200 THEN 'http_error'
    WHEN body IS NULL THEN 'bad_json' WHEN NOT json_valid(body) THEN 'bad_json'
    WHEN json_type(CASE WHEN json_valid(body) THEN body END) <> 'ARRAY' THEN 'bad_json' END AS page_reason
  FROM feed_pages
),
lastfetch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, batch_id, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM feed_pages WHERE feed IN ('couriers', 'restaurants')
  ) WHERE rn = 1 AND body IS NOT NULL AND json_valid(body)
    AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
),
el AS (
  SELECT feed, batch_id, page_no, CAST(i AS INTEGER) AS record_no, json_extract(body, '$[' || i || ']') AS e FROM (
    SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS i FROM lastfetch
  )
)
SELECT feed, batch_id, page_no, record_no,
  CASE WHEN json_type(e, '$."_id"') = 'VARCHAR' THEN json_extract_string(e, '$."_id"') END AS _id,
  CASE WHEN json_type(e, '$."name"') = 'VARCHAR' THEN json_extract_string(e, '$."name"') END AS name
FROM el WHERE json_type(e) = 'OBJECT'
