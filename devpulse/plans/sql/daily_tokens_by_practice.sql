-- Tokens per date and resolved practice over the 31 dates ending at the latest event date.
WITH clean AS (
  SELECT nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') AS email,
         nullif(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '') AS full_name,
         nullif(regexp_replace(practice, '^\s+|\s+$', '', 'g'), '') AS practice,
         nullif(regexp_replace(level, '^\s+|\s+$', '', 'g'), '') AS level,
         nullif(regexp_replace(location, '^\s+|\s+$', '', 'g'), '') AS location,
         exported_at, row_no
  FROM staff_directory
),
dim AS (
  SELECT email, full_name, practice, level, location FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY exported_at DESC, row_no DESC) AS rn
    FROM clean WHERE email IS NOT NULL) WHERE rn = 1
),
ev AS (
  SELECT e.*, d.full_name, coalesce(d.practice, e.resource_practice) AS employee_practice,
         d.level AS employee_level, d.location AS employee_location,
         coalesce(d.practice, e.resource_practice, 'Unknown') AS practice,
         coalesce(d.level, 'Unknown') AS level
  FROM usage_events e LEFT JOIN dim d ON e.user_email = d.email
)
SELECT event_date, practice,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       (coalesce(sum(input_tokens), 0) + coalesce(sum(output_tokens), 0))::BIGINT AS total_tokens
FROM ev WHERE event_date >= (SELECT max(event_date) FROM usage_events) - INTERVAL 30 DAY
GROUP BY event_date, practice
