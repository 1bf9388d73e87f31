-- Files directly in ProcessData_<state> folders whose names start with digits.
SELECT path, regexp_extract(path, '/ProcessData_([^/]+)/[^/]+$', 1) AS state,
       regexp_extract(path, '([^/]*)$', 1) AS file_name,
       regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)', 1) AS region_code
FROM output_files
WHERE regexp_matches(path, '/ProcessData_[^/]+/[0-9][^/]*$')
