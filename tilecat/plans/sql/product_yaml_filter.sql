WITH inv AS (SELECT DISTINCT bucket, url_decode(key) AS key, last_modified FROM bucket_inventory)
SELECT bucket, key, last_modified FROM inv
WHERE suffix(key, '.yaml') AND EXISTS (SELECT 1 FROM products p WHERE starts_with(inv.key, p.prefix))
