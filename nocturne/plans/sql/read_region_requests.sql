-- Distinct requested codes, trimmed of spaces and tabs and padded to five.
SELECT DISTINCT CASE WHEN length(regexp_replace(county_code, '^[ \t]+|[ \t]+$', '', 'g')) > 0 THEN lpad(regexp_replace(county_code, '^[ \t]+|[ \t]+$', '', 'g'), CAST(greatest(length(regexp_replace(county_code, '^[ \t]+|[ \t]+$', '', 'g')), 5) AS INTEGER), '0') END AS region_code FROM county_requests
WHERE CASE WHEN length(regexp_replace(county_code, '^[ \t]+|[ \t]+$', '', 'g')) > 0 THEN lpad(regexp_replace(county_code, '^[ \t]+|[ \t]+$', '', 'g'), CAST(greatest(length(regexp_replace(county_code, '^[ \t]+|[ \t]+$', '', 'g')), 5) AS INTEGER), '0') END IS NOT NULL
