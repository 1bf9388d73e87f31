-- Mean valid radiance per cell and day over all versions, exact repeats once.
SELECT gx, gy, date,
       avg(CASE WHEN quality_flag = 0 AND (cloud_mask // 64) % 4 <= 1 AND snow_flag = 0 AND dn <> 65535 THEN CAST(dn AS DOUBLE) * CAST(0.1 AS DOUBLE) END) AS value,
       count(*) FILTER (WHERE quality_flag = 0 AND (cloud_mask // 64) % 4 <= 1 AND snow_flag = 0 AND dn <> 65535) AS n_obs
FROM (SELECT DISTINCT granule, gx, gy, date, dn, quality_flag, cloud_mask, snow_flag FROM pixel_obs) d
GROUP BY gx, gy, date
