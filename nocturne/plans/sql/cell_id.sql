-- Centre-coordinate id of each observed cell.
SELECT gx, gy, printf('%s%.5f%s%.5f', CASE WHEN -180 + (gx + 0.5) / 240.0 < 0 THEN 'W' ELSE 'E' END, abs(-180 + (gx + 0.5) / 240.0), CASE WHEN 90 - (gy + 0.5) / 240.0 < 0 THEN 'S' ELSE 'N' END, abs(90 - (gy + 0.5) / 240.0)) AS xy_id FROM (SELECT DISTINCT gx, gy FROM pixel_obs) c
