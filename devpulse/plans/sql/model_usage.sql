-- API requests, cost and tokens per model.
SELECT model, count(*) AS requests, round(coalesce(sum(cost_usd), 0), 6) AS total_cost_usd,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens
FROM usage_events
WHERE event_body = 'devassist.api_request' AND model IS NOT NULL
GROUP BY model
