-- Median valid radiance of each cell and month, with the same month of the year before.
WITH one AS (SELECT gx, gy, date, arg_min({'dn': dn, 'q': quality_flag, 'c': cloud_mask, 's': snow_flag}, granule) AS r
             FROM pixel_obs GROUP BY gx, gy, date),
months AS (SELECT gx, gy, CAST(date_trunc('month', date) AS DATE) AS month, count(value) AS n_days, median(value) AS radiance
           FROM (SELECT gx, gy, date, CASE WHEN r.q = 0 AND (r.c // 64) % 4 <= 1 AND r.s = 0 AND r.dn <> 65535
                                           THEN CAST(r.dn AS DOUBLE) * CAST(0.1 AS DOUBLE) END AS value FROM one) t
           GROUP BY ALL)
SELECT printf('%s%.5f%s%.5f', CASE WHEN -180 + (m.gx + 0.5) / 240.0 < 0 THEN 'W' ELSE 'E' END, abs(-180 + (m.gx + 0.5) / 240.0),
              CASE WHEN 90 - (m.gy + 0.5) / 240.0 < 0 THEN 'S' ELSE 'N' END, abs(90 - (m.gy + 0.5) / 240.0)) AS xy_id,
       m.gx, m.gy, m.month, m.n_days, m.radiance, y.radiance AS year_before
FROM months m LEFT JOIN months y ON y.gx = m.gx AND y.gy = m.gy AND y.month = m.month - INTERVAL 1 YEAR
