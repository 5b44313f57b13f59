WITH inv AS (SELECT DISTINCT bucket, url_decode(key) AS key, last_modified FROM bucket_inventory),
d AS (SELECT bucket, key, regexp_extract(key, '^(.*)/[^/]*$', 1) AS dir, last_modified FROM inv WHERE suffix(key, '.yaml')),
k AS (SELECT DISTINCT d.bucket, d.key, d.dir, d.last_modified FROM d
      JOIN products p ON contains(d.dir, p.prefix) AND d.dir <> p.prefix),
i AS (SELECT bucket, key, last_modified AS yaml_modified,
             dir || '/' || regexp_replace(regexp_extract(key, '[^/]*$', 0), '\.yaml$', '') || '_STAC.json' AS item_key
      FROM k)
SELECT i.bucket, i.key, i.item_key, i.yaml_modified, t.last_modified AS item_modified
FROM i JOIN inv t ON t.bucket = i.bucket AND t.key = i.item_key
WHERE i.yaml_modified > t.last_modified
