WITH g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY grid_name, feature_no) AS _rn FROM tile_grid)
           WHERE _rn = 1),
named AS (SELECT grid_name, feature_no, coalesce(properties.label, properties.MGRS) AS name,
                 geometry.coordinates[1] AS r0
          FROM g WHERE coalesce(properties.label, properties.MGRS) IS NOT NULL),
closed AS (SELECT *, CASE WHEN r0[1] = r0[len(r0)] THEN r0 ELSE list_append(r0, r0[1]) END AS r FROM named),
e AS (SELECT grid_name, feature_no, name, len(r0) AS n0, r, unnest(range(1, len(r))) AS i FROM closed),
t AS (SELECT grid_name, feature_no, name, n0,
             r[i][1] * r[i + 1][2] - r[i + 1][1] * r[i][2] AS c,
             r[i][1] + r[i + 1][1] AS sx, r[i][2] + r[i + 1][2] AS sy FROM e),
s AS (SELECT grid_name, feature_no, name, max(n0) AS n0, sum(c) AS a2, sum(sx * c) AS mx, sum(sy * c) AS my
      FROM t GROUP BY grid_name, feature_no, name),
c AS (SELECT grid_name, feature_no, name,
             CASE WHEN n0 >= 3 AND a2 <> 0 THEN mx / (a2 * 3) END AS cx,
             CASE WHEN n0 >= 3 AND a2 <> 0 THEN my / (a2 * 3) END AS cy FROM s)
SELECT grid_name, feature_no, name, cx, cy, printf('%.2f', cx) AS lon2, printf('%.2f', cy) AS lat2 FROM c
