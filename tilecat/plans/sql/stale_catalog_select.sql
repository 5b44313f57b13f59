SELECT DISTINCT bucket, url_decode(key) AS key FROM bucket_inventory
WHERE bucket = 'tilearchive-public' AND regexp_extract(url_decode(key), '[^/]*$', 0) = 'catalog.json'
