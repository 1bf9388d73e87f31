-- Acquisition date from the first .AYYYYDDD. token of the file name.
WITH n AS (SELECT path, regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.A([0-9]{7})\.', 1) AS d FROM granules)
SELECT path,
       CASE WHEN d <> '' AND CAST(substr(d, 5, 3) AS INTEGER) >= 1
                 AND year(make_date(CAST(substr(d, 1, 4) AS INTEGER), 1, 1) + (CAST(substr(d, 5, 3) AS INTEGER) - 1))
                     = CAST(substr(d, 1, 4) AS INTEGER)
            THEN make_date(CAST(substr(d, 1, 4) AS INTEGER), 1, 1) + (CAST(substr(d, 5, 3) AS INTEGER) - 1) END AS date
FROM n
