WITH inv AS (SELECT DISTINCT bucket, url_decode(key) AS key FROM bucket_inventory),
d AS (SELECT bucket, key, regexp_extract(key, '^(.*)/[^/]*$', 1) AS dir FROM inv WHERE suffix(key, '.yaml')),
dk AS (SELECT DISTINCT d.bucket, d.key FROM d JOIN products p ON contains(d.dir, p.prefix) AND d.dir <> p.prefix),
io AS (SELECT k.bucket, k.key, min(p.ordinal) AS product_ordinal FROM dk k LEFT JOIN products p ON contains(k.key, p.prefix)
       GROUP BY 1, 2),
tmpl AS (
  SELECT ordinal, template,
    regexp_replace(regexp_replace(replace(template, '.', '\.'), '\{[^}:]*\}', '(.+?)', 'g'),
                   '\{[^}:]*:([0-9]+)\}', '(.{\1,}?)', 'g') AS rx,
    '\1/' || array_to_string(list_transform(string_split(template, '{'), lambda x, j:
        CASE WHEN j = 1 THEN x ELSE '\' || CAST(j AS VARCHAR) || substr(x, strpos(x, '}') + 1) END), '') AS rp_prefixed,
    array_to_string(list_transform(string_split(template, '{'), lambda x, j:
        CASE WHEN j = 1 THEN x ELSE '\' || CAST(j - 1 AS VARCHAR) || substr(x, strpos(x, '}') + 1) END), '') AS rp_bare
  FROM (SELECT ordinal, catalog_structure[-1] AS template FROM products)),
m AS (
  SELECT o.bucket, o.key, o.product_ordinal,
    CASE WHEN regexp_matches(o.key, '^(.+?)/' || t.rx || '/(.+?)$', 'i')
           THEN regexp_replace(o.key, '^(.+?)/' || t.rx || '/(.+?)$', t.rp_prefixed, 'i')
         WHEN regexp_matches(o.key, '^' || t.rx || '/(.+?)$', 'i')
           THEN regexp_replace(o.key, '^' || t.rx || '/(.+?)$', t.rp_bare, 'i') END AS prefix
  FROM io o LEFT JOIN tmpl t ON t.ordinal = o.product_ordinal)
SELECT bucket, key, product_ordinal, prefix || '/catalog.json' AS parent_key,
  CASE WHEN prefix IS NULL THEN 'catalog template does not match the key' END AS error
FROM m
