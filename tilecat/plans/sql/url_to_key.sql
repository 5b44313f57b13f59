WITH l AS (
  SELECT DISTINCT list_name, line_no, regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS line
  FROM key_lists WHERE starts_with(list_name, 'backfill/listing-')
), r AS (
  SELECT *, substr(line, length('s3://tilearchive-public/') + 1) AS rest FROM l
)
SELECT list_name, line_no,
  CASE WHEN starts_with(line, 's3://tilearchive-public/') AND suffix(rest, '.yaml') THEN rest END AS key,
  CASE WHEN starts_with(line, 's3://tilearchive-public/') AND suffix(rest, '.yaml') THEN NULL
       WHEN starts_with(line, 's3://tilearchive-public/') THEN 'no_match'
       WHEN starts_with(line, 's3://') THEN 'other_bucket'
       ELSE 'not_url' END AS reject
FROM r
