WITH inv AS (SELECT DISTINCT bucket, url_decode(key) AS key FROM bucket_inventory),
pyf AS (SELECT bucket, key FROM inv
        WHERE suffix(key, '.yaml') AND EXISTS (SELECT 1 FROM products p WHERE starts_with(inv.key, p.prefix))),
io AS (SELECT f.bucket, f.key, min(p.ordinal) AS o FROM pyf f JOIN products p ON contains(f.key, p.prefix) GROUP BY 1, 2),
co AS (SELECT f.bucket, f.key, min(p.ordinal) AS o FROM pyf f JOIN products p
       ON contains(f.key, p.prefix) OR contains(p.prefix, f.key) GROUP BY 1, 2)
SELECT f.bucket, f.key, io.o AS item_ordinal, pi.name AS item_product, co.o AS catalog_ordinal, pc.name AS catalog_product
FROM pyf f
LEFT JOIN io USING (bucket, key) LEFT JOIN co USING (bucket, key)
LEFT JOIN products pi ON pi.ordinal = io.o LEFT JOIN products pc ON pc.ordinal = co.o
