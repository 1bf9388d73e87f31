-- Mean of each cell's non-null values, their count and its number of dated rows.
WITH ms AS (SELECT gx, gy, date,
         CASE WHEN r.quality_flag = 0 AND (r.cloud_mask // 64) % 4 <= 1 AND r.snow_flag = 0 AND r.dn <> 65535
              THEN CAST(r.dn AS DOUBLE) * CAST(0.1 AS DOUBLE) END AS value
  FROM (SELECT gx, gy, date,
               arg_min({'dn': dn, 'quality_flag': quality_flag, 'cloud_mask': cloud_mask,
                        'snow_flag': snow_flag}, granule) AS r
        FROM pixel_obs GROUP BY gx, gy, date) t)
SELECT printf('%s%.5f%s%.5f', CASE WHEN -180 + (gx + 0.5) / 240.0 < 0 THEN 'W' ELSE 'E' END, abs(-180 + (gx + 0.5) / 240.0), CASE WHEN 90 - (gy + 0.5) / 240.0 < 0 THEN 'S' ELSE 'N' END, abs(90 - (gy + 0.5) / 240.0)) AS xy_id, gx, gy, avg(value) AS mean_value, count(value) AS n_valid, count(*) AS n_dates
FROM ms GROUP BY gx, gy
