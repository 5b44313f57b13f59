WITH inv AS (SELECT DISTINCT bucket, url_decode(key) AS key, size, last_modified FROM bucket_inventory),
po AS (SELECT i.bucket, i.key, min(p.ordinal) AS o FROM inv i JOIN products p ON contains(i.key, p.prefix) GROUP BY 1, 2)
SELECT i.bucket, pr.name AS product, CAST(date_trunc('month', i.last_modified) AS DATE) AS month,
       count(*) AS objects, sum(i.size) AS bytes
FROM inv i LEFT JOIN po USING (bucket, key) LEFT JOIN products pr ON pr.ordinal = po.o
GROUP BY 1, 2, 3
