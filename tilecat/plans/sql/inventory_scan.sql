SELECT bucket, key, min(raw_key) AS raw_key, min(size) AS size, min(last_modified) AS last_modified
FROM (SELECT bucket, url_decode(key) AS key, key AS raw_key, size, last_modified FROM bucket_inventory)
GROUP BY bucket, key
