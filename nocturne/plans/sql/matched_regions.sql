-- Requested codes that have a county feature with a shape.
SELECT DISTINCT CASE WHEN length(regexp_replace(county_code, '^[ \t]+|[ \t]+$', '', 'g')) > 0 THEN lpad(regexp_replace(county_code, '^[ \t]+|[ \t]+$', '', 'g'), CAST(greatest(length(regexp_replace(county_code, '^[ \t]+|[ \t]+$', '', 'g')), 5) AS INTEGER), '0') END AS region_code FROM county_requests
WHERE CASE WHEN length(regexp_replace(county_code, '^[ \t]+|[ \t]+$', '', 'g')) > 0 THEN lpad(regexp_replace(county_code, '^[ \t]+|[ \t]+$', '', 'g'), CAST(greatest(length(regexp_replace(county_code, '^[ \t]+|[ \t]+$', '', 'g')), 5) AS INTEGER), '0') END IN (SELECT CASE WHEN length(regexp_replace(region_code, '^[ \t]+|[ \t]+$', '', 'g')) > 0 THEN lpad(regexp_replace(region_code, '^[ \t]+|[ \t]+$', '', 'g'), CAST(greatest(length(regexp_replace(region_code, '^[ \t]+|[ \t]+$', '', 'g')), 5) AS INTEGER), '0') END FROM counties WHERE geom IS NOT NULL)
