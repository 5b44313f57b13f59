SELECT DISTINCT bucket, url_decode(key) AS key, last_modified FROM bucket_inventory
