-- Per-user activity profile.
SELECT user_email, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT event_date) AS active_days,
       coalesce(sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0)), 0)::BIGINT AS total_tokens,
       round(coalesce(sum(cost_usd), 0), 4) AS total_cost_usd,
       min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
FROM usage_events GROUP BY user_email
