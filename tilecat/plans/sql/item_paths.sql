WITH inv AS (SELECT DISTINCT bucket, url_decode(key) AS key FROM bucket_inventory),
d AS (SELECT bucket, key, regexp_extract(key, '^(.*)/[^/]*$', 1) AS dir FROM inv WHERE suffix(key, '.yaml')),
k AS (SELECT DISTINCT d.bucket, d.key, d.dir FROM d JOIN products p ON contains(d.dir, p.prefix) AND d.dir <> p.prefix),
i AS (SELECT bucket, key,
             dir || '/' || regexp_replace(regexp_extract(key, '[^/]*$', 0), '\.yaml$', '') || '_STAC.json' AS item_key
      FROM k)
SELECT bucket, key, item_key, rtrim((SELECT domain FROM site_config), '/') || '/' || item_key AS item_href FROM i
