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
raster AS (SELECT * FROM scan WHERE suffix(folder, '.TIF') OR suffix(folder, '.tif') OR suffix(folder, '.tiff')),
mo AS (SELECT DISTINCT regexp_extract(report_key, '([^/]*)\.json$', 1) AS month FROM arch WHERE period_kind = 'month'),
done AS (SELECT month FROM mo WHERE month < (SELECT max(month) FROM mo)),
monthly AS (SELECT month, folder, max(hits) AS hits, sum(bytes) AS bytes FROM raster
            WHERE period_kind = 'month' AND month IN (SELECT month FROM done) GROUP BY month, folder),
f AS (SELECT DISTINCT folder FROM monthly),
seg AS (SELECT folder, string_split(folder, '/') AS s, len(string_split(folder, '/')) AS n,
               string_split(string_split(folder, '/')[-1], '_') AS t,
               string_split(split_part(string_split(folder, '/')[-1], '.tif', 1), '_') AS cut FROM f),
xy AS (SELECT *,
         CASE WHEN len(list_filter(s, lambda g: starts_with(lower(g), 'x_'))) > 0
              THEN substr(list_filter(s, lambda g: starts_with(lower(g), 'x_'))[-1], 3) END AS x,
         CASE WHEN len(list_filter(s, lambda g: starts_with(lower(g), 'y_'))) > 0
              THEN substr(list_filter(s, lambda g: starts_with(lower(g), 'y_'))[-1], 3) END AS y
       FROM seg)
SELECT folder,
  CASE WHEN (s[1] = 'hltc' AND n > 2) OR s[1] = 'item_v2' THEN cut[5]
       WHEN s[1] = 'nidem' AND n > 2 THEN t[4]
       WHEN (s[1] = 'projects' AND n > 2) OR s[1] = 'weathering-intensity'
            OR (s[1] = 'multi-scale-topographic-position' AND n > 2) THEN ' '
       ELSE '<none>' END AS lat,
  CASE WHEN (s[1] = 'hltc' AND n > 2) OR s[1] = 'item_v2' THEN t[4]
       WHEN s[1] = 'nidem' AND n > 2 THEN t[3]
       WHEN (s[1] = 'projects' AND n > 2) OR s[1] = 'weathering-intensity'
            OR (s[1] = 'multi-scale-topographic-position' AND n > 2) THEN ' '
       ELSE '<none>' END AS lon
FROM xy
