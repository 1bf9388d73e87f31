-- Every observed cell on every observed date, NULL where the cell has no row.
WITH ms AS (SELECT gx, gy, date,
         CASE WHEN r.quality_flag = 0 AND (r.cloud_mask // 64) % 4 <= 1 AND r.snow_flag = 0 AND r.dn <> 65535
              THEN CAST(r.dn AS DOUBLE) * CAST(0.1 AS DOUBLE) END AS value
  FROM (SELECT gx, gy, date,
               arg_min({'dn': dn, 'quality_flag': quality_flag, 'cloud_mask': cloud_mask,
                        'snow_flag': snow_flag}, granule) AS r
        FROM pixel_obs GROUP BY gx, gy, date) t),
axis AS (SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS pos
         FROM (SELECT DISTINCT date FROM pixel_obs) d),
cells AS (SELECT DISTINCT gx, gy FROM pixel_obs)
SELECT printf('%s%.5f%s%.5f', CASE WHEN -180 + (c.gx + 0.5) / 240.0 < 0 THEN 'W' ELSE 'E' END, abs(-180 + (c.gx + 0.5) / 240.0), CASE WHEN 90 - (c.gy + 0.5) / 240.0 < 0 THEN 'S' ELSE 'N' END, abs(90 - (c.gy + 0.5) / 240.0)) AS xy_id, c.gx AS gx, c.gy AS gy, a.pos, a.date, ms.value
FROM cells c CROSS JOIN axis a
LEFT JOIN ms ON ms.gx = c.gx AND ms.gy = c.gy AND ms.date = a.date
