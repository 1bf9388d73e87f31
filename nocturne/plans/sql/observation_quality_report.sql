-- Observations per tile and day and the reasons they were masked.
SELECT tile_id, date, count(*) AS n_rows,
       count(*) FILTER (WHERE quality_flag = 0 AND (cloud_mask // 64) % 4 <= 1 AND snow_flag = 0 AND dn <> 65535) AS n_valid,
       count(*) FILTER (WHERE quality_flag <> 0) AS n_bad_quality,
       count(*) FILTER (WHERE (cloud_mask // 64) % 4 >= 2) AS n_cloudy,
       count(*) FILTER (WHERE snow_flag <> 0) AS n_snow,
       count(*) FILTER (WHERE dn = 65535) AS n_fill,
       count(DISTINCT granule) AS n_granules
FROM pixel_obs GROUP BY tile_id, date
