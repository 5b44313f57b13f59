WITH inv AS (SELECT bucket, url_decode(key) AS key, min(last_modified) AS last_modified
             FROM bucket_inventory GROUP BY 1, 2),
d AS (SELECT bucket, key, regexp_extract(key, '^(.*)/[^/]*$', 1) AS dir, last_modified FROM inv WHERE suffix(key, '.yaml')),
k AS (SELECT DISTINCT d.bucket, d.key, d.dir, d.last_modified FROM d
      JOIN products p ON contains(d.dir, p.prefix) AND d.dir <> p.prefix),
i AS (SELECT bucket, key, last_modified,
             dir || '/' || regexp_replace(regexp_extract(key, '[^/]*$', 0), '\.yaml$', '') || '_STAC.json' AS item_key
      FROM k)
SELECT bucket, key, item_key, last_modified FROM i
WHERE NOT EXISTS (SELECT 1 FROM inv WHERE inv.bucket = i.bucket AND inv.key = i.item_key)
