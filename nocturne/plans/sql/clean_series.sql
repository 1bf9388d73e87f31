-- Despiked seven-position trailing mean of lit cells on the observed axis.
-- Neighbours of a present value are found by a self-join within +-3 positions;
-- the smallest offset that gathers three present neighbours decides the set.
WITH ms AS (
  SELECT gx, gy, date,
         CASE WHEN r.quality_flag = 0 AND (r.cloud_mask // 64) % 4 <= 1
                   AND r.snow_flag = 0 AND r.dn <> 65535
              THEN CAST(r.dn AS DOUBLE) * CAST(0.1 AS DOUBLE) END AS v
  FROM (SELECT gx, gy, date,
               arg_min({'dn': dn, 'quality_flag': quality_flag, 'cloud_mask': cloud_mask,
                        'snow_flag': snow_flag}, granule) AS r
        FROM pixel_obs GROUP BY gx, gy, date) t
),
axis AS (SELECT date, CAST(ROW_NUMBER() OVER (ORDER BY date) - 1 AS INTEGER) AS pos
         FROM (SELECT DISTINCT date FROM pixel_obs) d),
lit AS (SELECT gx, gy FROM ms GROUP BY gx, gy HAVING avg(v) >= 0.5),
dense AS (
  SELECT c.gx, c.gy, a.pos, a.date, ms.v
  FROM lit c CROSS JOIN axis a
  LEFT JOIN ms ON ms.gx = c.gx AND ms.gy = c.gy AND ms.date = a.date
),
nb AS (
  SELECT d.gx, d.gy, d.pos, n.v AS nv, abs(n.pos - d.pos) AS off
  FROM dense d JOIN dense n
    ON n.gx = d.gx AND n.gy = d.gy AND n.pos BETWEEN d.pos - 3 AND d.pos + 3
   AND n.pos <> d.pos AND n.v IS NOT NULL
  WHERE d.v IS NOT NULL
),
reach AS (
  SELECT gx, gy, pos,
         CASE WHEN count(*) FILTER (WHERE off <= 1) >= 3 THEN 1
              WHEN count(*) FILTER (WHERE off <= 2) >= 3 THEN 2
              WHEN count(*) >= 3 THEN 3 END AS o
  FROM nb GROUP BY gx, gy, pos
),
sel AS (
  SELECT nb.gx, nb.gy, nb.pos, list_sort(list(nb.nv)) AS s
  FROM nb JOIN reach r ON r.gx = nb.gx AND r.gy = nb.gy AND r.pos = nb.pos
  WHERE r.o IS NOT NULL AND nb.off <= r.o
  GROUP BY nb.gx, nb.gy, nb.pos
),
med AS (
  SELECT gx, gy, pos, s,
         (s[(len(s) + 1) // 2] + s[len(s) // 2 + 1]) / 2.0 AS m
  FROM sel
),
dev AS (
  SELECT gx, gy, pos, m, list_sort(list_transform(s, lambda x: abs(x - m))) AS a FROM med
),
mad AS (
  SELECT gx, gy, pos, m, (a[(len(a) + 1) // 2] + a[len(a) // 2 + 1]) / 2.0 AS mad FROM dev
),
despiked AS (
  SELECT d.gx, d.gy, d.pos, d.date,
         CASE WHEN d.v IS NOT NULL AND mad.mad > 0 AND abs(d.v - mad.m) > 5 * mad.mad
              THEN NULL ELSE d.v END AS v
  FROM dense d LEFT JOIN mad ON mad.gx = d.gx AND mad.gy = d.gy AND mad.pos = d.pos
)
SELECT printf('%s%.5f%s%.5f',
              CASE WHEN -180 + (gx + 0.5) / 240.0 < 0 THEN 'W' ELSE 'E' END,
              abs(-180 + (gx + 0.5) / 240.0),
              CASE WHEN 90 - (gy + 0.5) / 240.0 < 0 THEN 'S' ELSE 'N' END,
              abs(90 - (gy + 0.5) / 240.0)) AS xy_id,
       gx, gy, date,
       avg(v) OVER (PARTITION BY gx, gy ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS value
FROM despiked
