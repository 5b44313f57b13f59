WITH g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY grid_name, feature_no) AS _rn FROM tile_grid)
           WHERE _rn = 1)
SELECT grid_name, feature_no,
       row_number() OVER (ORDER BY CASE grid_name WHEN 'albers' THEN 0 WHEN 'mgrs' THEN 1 ELSE 2 END, feature_no) - 1 AS ordinal,
       coalesce(properties.label, properties.MGRS) AS name,
       geometry.coordinates[1] AS ring,
       CASE WHEN coalesce(properties.label, properties.MGRS) IS NULL THEN 'feature has neither label nor MGRS name' END AS error
FROM g
