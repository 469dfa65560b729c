-- API errors next to requests per model, with status codes and retries.
WITH c AS (SELECT * FROM usage_events WHERE model IS NOT NULL AND event_name IN ('api_request', 'api_error')),
a AS (
  SELECT model,
         count(*) FILTER (WHERE event_name = 'api_request') AS api_requests,
         count(*) FILTER (WHERE event_name = 'api_error') AS api_errors,
         count(DISTINCT CASE WHEN event_name = 'api_error' THEN status_code END) AS status_codes,
         round(avg(CASE WHEN event_name = 'api_error' THEN attempt END), 3) AS avg_attempt,
         round(avg(CASE WHEN event_name = 'api_error' THEN duration_ms END), 2) AS avg_error_duration_ms
  FROM c GROUP BY model)
SELECT model, api_requests, api_errors,
       CASE WHEN api_errors + api_requests > 0 THEN round(api_errors / (api_errors + api_requests), 4) END AS error_share,
       status_codes, avg_attempt, avg_error_duration_ms
FROM a
