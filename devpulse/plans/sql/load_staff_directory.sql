-- Cleaned directory rows: fields stripped of edge white space, empty as NULL, rows without email dropped.
SELECT * FROM (
  SELECT nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') AS email,
         nullif(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '') AS full_name,
         nullif(regexp_replace(practice, '^\s+|\s+$', '', 'g'), '') AS practice,
         nullif(regexp_replace(level, '^\s+|\s+$', '', 'g'), '') AS level,
         nullif(regexp_replace(location, '^\s+|\s+$', '', 'g'), '') AS location,
         export_file, exported_at, row_no
  FROM staff_directory)
WHERE email IS NOT NULL
