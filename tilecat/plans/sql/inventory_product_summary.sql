WITH inv AS (SELECT bucket, url_decode(key) AS key, min(size) AS size, min(last_modified) AS last_modified
             FROM bucket_inventory GROUP BY 1, 2),
dk AS (SELECT DISTINCT i.bucket, i.key FROM inv i JOIN products p
       ON suffix(i.key, '.yaml') AND contains(regexp_extract(i.key, '^(.*)/[^/]*$', 1), p.prefix)
          AND regexp_extract(i.key, '^(.*)/[^/]*$', 1) <> p.prefix),
po AS (SELECT i.bucket, i.key, min(p.ordinal) AS o FROM inv i JOIN products p ON contains(i.key, p.prefix) GROUP BY 1, 2),
c AS (
  SELECT i.bucket, pr.name AS product,
    CASE WHEN dk.key IS NOT NULL THEN 'dataset_yaml'
         WHEN suffix(i.key, '_STAC.json') THEN 'item'
         WHEN regexp_extract(i.key, '[^/]*$', 0) = 'catalog.json' THEN 'catalog'
         WHEN suffix(i.key, '.tif') OR suffix(i.key, '.tiff') OR suffix(i.key, '.TIF') THEN 'raster'
         ELSE 'other' END AS kind,
    i.size, i.last_modified
  FROM inv i LEFT JOIN dk USING (bucket, key) LEFT JOIN po USING (bucket, key) LEFT JOIN products pr ON pr.ordinal = po.o)
SELECT bucket, product, kind, count(*) AS objects, sum(size) AS bytes, count(*) FILTER (WHERE size IS NULL) AS null_sizes,
       min(last_modified) AS first_modified, max(last_modified) AS last_modified
FROM c GROUP BY bucket, product, kind
