-- Every observation with dn blanked where a test fails, and whether it passed.
SELECT granule, gx, gy, date, CASE WHEN quality_flag = 0 AND (cloud_mask // 64) % 4 <= 1 AND snow_flag = 0 AND dn <> 65535 THEN dn END AS dn, (quality_flag = 0 AND (cloud_mask // 64) % 4 <= 1 AND snow_flag = 0 AND dn <> 65535) AS valid
FROM pixel_obs
