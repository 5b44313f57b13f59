WITH inv AS (SELECT DISTINCT bucket, url_decode(key) AS key FROM bucket_inventory),
pyf AS (SELECT bucket, key FROM inv
        WHERE suffix(key, '.yaml') AND EXISTS (SELECT 1 FROM products p WHERE starts_with(inv.key, p.prefix))),
ord AS (SELECT f.bucket, f.key, min(p.ordinal) AS product_ordinal FROM pyf f JOIN products p
        ON contains(f.key, p.prefix) OR contains(p.prefix, f.key) GROUP BY 1, 2),
tl AS (SELECT ordinal, unnest(catalog_structure) AS template, generate_subscripts(catalog_structure, 1) AS i FROM products),
tmpl AS (
  SELECT ordinal, i,
    regexp_replace(regexp_replace(replace(template, '.', '\.'), '\{[^}:]*\}', '(.+?)', 'g'),
                   '\{[^}:]*:([0-9]+)\}', '(.{\1,}?)', 'g') AS rx,
    '\1/' || array_to_string(list_transform(string_split(template, '{'), lambda x, j:
        CASE WHEN j = 1 THEN x ELSE '\' || CAST(j AS VARCHAR) || substr(x, strpos(x, '}') + 1) END), '') AS rp_prefixed,
    array_to_string(list_transform(string_split(template, '{'), lambda x, j:
        CASE WHEN j = 1 THEN x ELSE '\' || CAST(j - 1 AS VARCHAR) || substr(x, strpos(x, '}') + 1) END), '') AS rp_bare
  FROM tl),
m AS (
  SELECT o.bucket, o.key, o.product_ordinal, t.i,
    CASE WHEN regexp_matches(o.key, '^(.+?)/' || t.rx || '/(.+?)$', 'i')
           THEN regexp_replace(o.key, '^(.+?)/' || t.rx || '/(.+?)$', t.rp_prefixed, 'i')
         WHEN regexp_matches(o.key, '^' || t.rx || '/(.+?)$', 'i')
           THEN regexp_replace(o.key, '^' || t.rx || '/(.+?)$', t.rp_bare, 'i') END AS prefix
  FROM ord o JOIN tmpl t ON t.ordinal = o.product_ordinal)
, pre AS (SELECT bucket, key, product_ordinal,
  CASE WHEN count(*) FILTER (WHERE prefix IS NULL) = 0 THEN list(prefix ORDER BY i) END AS prefixes,
  CASE WHEN count(*) FILTER (WHERE prefix IS NULL) > 0 THEN 'catalog template does not match the key' END AS error
FROM m GROUP BY bucket, key, product_ordinal),
ok AS (SELECT bucket, key, prefixes, len(prefixes) AS n,
              regexp_extract(prefixes[1], '^(.*)/[^/]*$', 1) AS coll,
              regexp_extract(key, '^(.*)/[^/]*$', 1) || '/' || regexp_replace(regexp_extract(key, '[^/]*$', 0), '\.yaml$', '') || '_STAC.json' AS item_key
       FROM pre WHERE prefixes IS NOT NULL),
mid AS (SELECT *, unnest(range(1, n)) AS i FROM ok),
edges AS (
  SELECT DISTINCT * FROM (
    SELECT 'collection' AS kind, coll AS prefix, CAST(NULL AS VARCHAR) AS parent, prefixes[1] || '/catalog.json' AS target FROM ok
    UNION ALL
    SELECT 'catalog', prefixes[i], CASE WHEN i = 1 THEN coll || '/catalog.json' ELSE prefixes[i - 1] || '/catalog.json' END,
           prefixes[i + 1] || '/catalog.json' FROM mid
    UNION ALL
    SELECT 'leaf', prefixes[n], CASE WHEN n = 1 THEN coll || '/catalog.json' ELSE prefixes[n - 1] || '/catalog.json' END,
           item_key FROM ok))
SELECT kind, prefix, parent, target FROM edges
