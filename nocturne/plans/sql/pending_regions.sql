-- Requested counties with a boundary that no progress file lists yet.
WITH req AS (SELECT DISTINCT CASE WHEN length(regexp_replace(county_code, '^[ \t\r\n\x{FEFF}]+|[ \t\r\n\x{FEFF}]+$', '', 'g')) > 0 THEN lpad(regexp_replace(county_code, '^[ \t\r\n\x{FEFF}]+|[ \t\r\n\x{FEFF}]+$', '', 'g'), CAST(greatest(length(regexp_replace(county_code, '^[ \t\r\n\x{FEFF}]+|[ \t\r\n\x{FEFF}]+$', '', 'g')), 5) AS INTEGER), '0') END AS c FROM county_requests),
reg AS (SELECT DISTINCT CASE WHEN length(regexp_replace(region_code, '^[ \t\r\n\x{FEFF}]+|[ \t\r\n\x{FEFF}]+$', '', 'g')) > 0 THEN lpad(regexp_replace(region_code, '^[ \t\r\n\x{FEFF}]+|[ \t\r\n\x{FEFF}]+$', '', 'g'), CAST(greatest(length(regexp_replace(region_code, '^[ \t\r\n\x{FEFF}]+|[ \t\r\n\x{FEFF}]+$', '', 'g')), 5) AS INTEGER), '0') END AS c FROM counties WHERE geom IS NOT NULL),
done AS (SELECT DISTINCT CASE WHEN length(regexp_replace(line, '^[ \t\r\n\x{FEFF}]+|[ \t\r\n\x{FEFF}]+$', '', 'g')) > 0 THEN lpad(regexp_replace(line, '^[ \t\r\n\x{FEFF}]+|[ \t\r\n\x{FEFF}]+$', '', 'g'), CAST(greatest(length(regexp_replace(line, '^[ \t\r\n\x{FEFF}]+|[ \t\r\n\x{FEFF}]+$', '', 'g')), 5) AS INTEGER), '0') END AS c FROM done_log)
SELECT c AS region_code FROM req
WHERE c IS NOT NULL AND c IN (SELECT c FROM reg) AND c NOT IN (SELECT c FROM done WHERE c IS NOT NULL)
