-- Confidence level and row count of each cloud-mask value.
SELECT cloud_mask, CAST((cloud_mask // 64) % 4 AS INTEGER) AS confidence, count(*) AS n_rows
FROM pixel_obs GROUP BY cloud_mask
