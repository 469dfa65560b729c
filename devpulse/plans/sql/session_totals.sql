-- Per (practice, session): API and tool measures, sessions with an API row.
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
s AS (SELECT practice, session_id,
       coalesce(sum(CASE WHEN event_name = 'api_request' THEN coalesce(input_tokens, 0) + coalesce(output_tokens, 0) END), 0)::BIGINT AS session_tokens,
       count(*) FILTER (WHERE event_name = 'api_request') AS api_requests,
       sum(CASE WHEN event_name = 'api_request' THEN coalesce(cost_usd, 0) END)::DOUBLE AS total_cost_usd,
       coalesce(sum(CASE WHEN event_name = 'api_request' THEN coalesce(cache_read_tokens, 0) END), 0)::BIGINT AS cache_read_tokens,
       coalesce(sum(CASE WHEN event_name = 'api_request' THEN coalesce(cache_creation_tokens, 0) END), 0)::BIGINT AS cache_creation_tokens,
       count(*) FILTER (WHERE event_name = 'tool_result') AS tool_runs,
       count(*) FILTER (WHERE event_name = 'tool_result' AND success) AS successful_tool_runs
FROM ev WHERE session_id IS NOT NULL GROUP BY practice, session_id)
SELECT * FROM s WHERE api_requests > 0
