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
       FROM seg),
g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY grid_name, feature_no) AS _rn FROM tile_grid)
      WHERE _rn = 1),
ordg AS (SELECT grid_name, feature_no,
                row_number() OVER (ORDER BY CASE grid_name WHEN 'albers' THEN 0 WHEN 'mgrs' THEN 1 ELSE 2 END,
                                   feature_no) - 1 AS ordinal FROM g),
named AS (SELECT grid_name, feature_no, coalesce(properties.label, properties.MGRS) AS name,
                 geometry.coordinates[1] AS r0
          FROM g WHERE coalesce(properties.label, properties.MGRS) IS NOT NULL),
closed AS (SELECT *, CASE WHEN r0[1] = r0[len(r0)] THEN r0 ELSE list_append(r0, r0[1]) END AS r FROM named),
ge AS (SELECT grid_name, feature_no, name, len(r0) AS n0, r, unnest(range(1, len(r))) AS i FROM closed),
gt AS (SELECT grid_name, feature_no, name, n0,
              r[i][1] * r[i + 1][2] - r[i + 1][1] * r[i][2] AS c,
              r[i][1] + r[i + 1][1] AS sx, r[i][2] + r[i + 1][2] AS sy FROM ge),
gs AS (SELECT grid_name, feature_no, name, max(n0) AS n0, sum(c) AS a2, sum(sx * c) AS mx, sum(sy * c) AS my
       FROM gt GROUP BY grid_name, feature_no, name),
cent AS (SELECT gs.name, o.ordinal,
                printf('%.2f', CASE WHEN n0 >= 3 AND a2 <> 0 THEN mx / (a2 * 3) END) AS lon2,
                printf('%.2f', CASE WHEN n0 >= 3 AND a2 <> 0 THEN my / (a2 * 3) END) AS lat2
         FROM gs JOIN ordg o USING (grid_name, feature_no)),
best AS (SELECT name, arg_max(lat2, ordinal) AS lat2, arg_max(lon2, ordinal) AS lon2 FROM cent GROUP BY name),
rules AS (
  SELECT folder,
    CASE WHEN s[1] = 'L2' AND s[2] = 'sentinel-2-nrt' AND n > 2
              AND s[n - 1] IN ('NBAR', 'NBART', 'QA', 'SUPPLEMENTARY', 'LAMBERTIAN')
           THEN CASE WHEN len(string_split(s[n - 2], '_')) >= 2
                          AND length(string_split(s[n - 2], '_')[len(string_split(s[n - 2], '_')) - 1]) >= 1
                     THEN substr(string_split(s[n - 2], '_')[len(string_split(s[n - 2], '_')) - 1], 2) END
         WHEN (s[1] = 'hltc' AND n > 2) OR s[1] = 'item_v2' THEN t[3]
         WHEN s[1] = 'nidem' AND n > 2 THEN t[2]
         WHEN (s[1] = 'bare-earth' AND n > 2) OR s[1] IN ('geomedian-australia', 'WOfS', 'fractional-cover') THEN x || ',' || y
         WHEN (s[1] = 'projects' AND n > 2) OR s[1] = 'weathering-intensity'
              OR (s[1] = 'multi-scale-topographic-position' AND n > 2) THEN ' '
         ELSE '<none>' END AS spatial_id,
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
  FROM xy),
geo AS (SELECT m.month, m.folder, m.hits, m.bytes, r.spatial_id,
               CASE WHEN b.name IS NOT NULL THEN b.lat2 ELSE r.lat END AS lat,
               CASE WHEN b.name IS NOT NULL THEN b.lon2 ELSE r.lon END AS lon,
               b.name IS NOT NULL AS matched
        FROM monthly m JOIN rules r USING (folder) LEFT JOIN best b ON b.name = r.spatial_id)
SELECT spatial_id, lat, lon, count(DISTINCT folder) AS files, count(DISTINCT month) AS months,
       sum(hits) AS hits, sum(bytes) AS bytes
FROM geo WHERE matched GROUP BY spatial_id, lat, lon
