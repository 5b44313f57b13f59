WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_key, fetched_at, page_id) AS _rn
                    FROM access_reports) WHERE _rn = 1),
s AS (SELECT report_key, fetched_at, bool_and(http_status = 200) AS good FROM p GROUP BY 1, 2),
b AS (SELECT report_key, max(fetched_at) AS fetched_at FROM s WHERE good GROUP BY 1),
arch AS (SELECT p.report_key, p.period_kind, p.period, p.fetched_at, p.page_id, p.body
         FROM p JOIN b ON p.report_key = b.report_key AND p.fetched_at = b.fetched_at),
fj AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body)
                      THEN json_transform(body, '{"Files": "MAP(VARCHAR, JSON[])"}').Files END AS files
       FROM arch),
ent AS (SELECT report_key, period_kind, regexp_extract(report_key, '([^/]*)\.json$', 1) AS month, fetched_at, page_id,
               unnest(map_keys(files)) AS folder, unnest(map_values(files)) AS v FROM fj WHERE files IS NOT NULL),
scan AS (SELECT report_key, period_kind, month, fetched_at, page_id, folder,
                CASE WHEN regexp_matches(json_extract_string(v[1], '$'), '^-?[0-9]+$')
                     THEN TRY_CAST(json_extract_string(v[1], '$') AS BIGINT) END AS hits,
                CASE WHEN regexp_matches(json_extract_string(v[2], '$'), '^-?[0-9]+$')
                     THEN TRY_CAST(json_extract_string(v[2], '$') AS BIGINT) END AS bytes
         FROM ent),
raster AS (SELECT * FROM scan WHERE suffix(folder, '.TIF') OR suffix(folder, '.tif') OR suffix(folder, '.tiff'))
SELECT report_key, month, page_id, folder, hits, bytes FROM raster
