-- Centre, bounds and tile of each observed cell.
SELECT gx, gy, -180 + (gx + 0.5) / 240.0 AS lon, 90 - (gy + 0.5) / 240.0 AS lat,
       -180 + gx / 240.0 AS west, 90 - gy / 240.0 - 1 / 240.0 AS south,
       -180 + gx / 240.0 + 1 / 240.0 AS east, 90 - gy / 240.0 AS north,
       printf('h%02dv%02d', gx // 2400, gy // 2400) AS tile_id
FROM (SELECT DISTINCT gx, gy FROM pixel_obs) c
