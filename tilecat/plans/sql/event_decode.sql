WITH m AS (
  SELECT message_id, receive_count, received_at, body,
         body IS NOT NULL AND json_valid(body) AS valid,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body, '$.Records') END AS rtype
  FROM object_events),
rec AS (
  SELECT message_id, receive_count, received_at,
         unnest(json_extract(body, '$.Records[*]')) AS r,
         unnest(range(0, CAST(json_array_length(body, '$.Records') AS BIGINT))) AS position
  FROM m WHERE valid AND rtype = 'ARRAY')
SELECT message_id, receive_count, received_at, CAST(position AS INTEGER) AS position,
       json_extract_string(r, '$.s3.bucket.name') AS bucket,
       url_decode(replace(json_extract_string(r, '$.s3.object.key'), '+', ' ')) AS key,
       CAST(NULL AS VARCHAR) AS reason
FROM rec
UNION ALL
SELECT message_id, receive_count, received_at, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
       CASE WHEN valid THEN 'no_records' ELSE 'malformed' END
FROM m WHERE NOT valid OR rtype IS NULL OR rtype <> 'ARRAY'
