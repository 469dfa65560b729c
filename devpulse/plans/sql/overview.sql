-- Headline totals over all events.
SELECT count(*) AS total_events, count(DISTINCT session_id) AS total_sessions,
       count(DISTINCT user_email) AS total_users,
       round(coalesce(sum(cost_usd), 0), 6) AS total_cost_usd,
       coalesce(sum(input_tokens), 0)::BIGINT AS total_input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS total_output_tokens,
       min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
FROM usage_events
