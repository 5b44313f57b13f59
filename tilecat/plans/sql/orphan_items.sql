WITH inv AS (SELECT DISTINCT bucket, url_decode(key) AS key FROM bucket_inventory),
it AS (SELECT bucket, key AS item_key, substr(key, 1, length(key) - 10) || '.yaml' AS expected_yaml
       FROM inv WHERE suffix(key, '_STAC.json'))
SELECT bucket, item_key, expected_yaml FROM it
WHERE NOT EXISTS (SELECT 1 FROM inv WHERE inv.bucket = it.bucket AND inv.key = it.expected_yaml)
