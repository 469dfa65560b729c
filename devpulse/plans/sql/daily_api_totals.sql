-- API rows per date over the 30 dates ending at the latest API date.
WITH api AS (SELECT * FROM usage_events WHERE event_name = 'api_request'),
m AS (SELECT max(event_date) AS hi FROM api)
SELECT event_date,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       (coalesce(sum(input_tokens), 0) + coalesce(sum(output_tokens), 0))::BIGINT AS total_tokens,
       count(*) AS event_count, count(*) AS api_requests, count(DISTINCT session_id) AS sessions,
       round(coalesce(sum(cost_usd), 0), 4) AS total_cost_usd
FROM api, m WHERE event_date >= hi - INTERVAL 29 DAY
GROUP BY event_date
