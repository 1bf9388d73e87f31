-- Radiance of valid observations, scaled once.
SELECT granule, gx, gy, date,
       CASE WHEN quality_flag = 0 AND (cloud_mask // 64) % 4 <= 1 AND snow_flag = 0 AND dn <> 65535 THEN CAST(dn AS DOUBLE) * CAST(0.1 AS DOUBLE) END AS value
FROM pixel_obs
