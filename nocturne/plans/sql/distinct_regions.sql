-- Distinct (name, code) pairs of counties with incidents and their incident counts.
SELECT county AS region_name, CASE WHEN length(regexp_replace(county_code, '^[ \t\r\n\x{FEFF}]+|[ \t\r\n\x{FEFF}]+$', '', 'g')) > 0 THEN lpad(regexp_replace(county_code, '^[ \t\r\n\x{FEFF}]+|[ \t\r\n\x{FEFF}]+$', '', 'g'), CAST(greatest(length(regexp_replace(county_code, '^[ \t\r\n\x{FEFF}]+|[ \t\r\n\x{FEFF}]+$', '', 'g')), 5) AS INTEGER), '0') END AS region_code, count(*) AS n_incidents
FROM incidents GROUP BY 1, 2
