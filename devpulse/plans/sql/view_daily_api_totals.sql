-- API tokens, requests and sessions per saved view and day.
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
),
vw AS (
  SELECT view_id,
         CASE WHEN date_from IS NOT NULL AND date_to IS NOT NULL THEN least(date_from, date_to) ELSE date_from END AS lo,
         CASE WHEN date_from IS NOT NULL AND date_to IS NOT NULL THEN greatest(date_from, date_to) ELSE date_to END AS hi,
         practices, levels, models, users
  FROM saved_views
),
tagged AS (
  SELECT v.view_id, ev.* FROM ev JOIN vw v
    ON (v.lo IS NULL OR ev.event_date >= v.lo) AND (v.hi IS NULL OR ev.event_date <= v.hi)
   AND (v.practices IS NULL OR len(v.practices) = 0 OR list_contains(v.practices, ev.practice))
   AND (v.levels IS NULL OR len(v.levels) = 0 OR list_contains(v.levels, ev.level))
   AND (v.models IS NULL OR len(v.models) = 0 OR coalesce(list_contains(v.models, ev.model), false))
   AND (v.users IS NULL OR len(v.users) = 0 OR list_contains(v.users, ev.user_email))
)
SELECT view_id, event_date, coalesce(sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0)), 0)::BIGINT AS total_tokens,
       count(*) AS api_requests, count(DISTINCT session_id) AS sessions
FROM tagged WHERE event_body = 'devassist.api_request' GROUP BY view_id, event_date
