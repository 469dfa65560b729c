-- Activity per UTC hour.
SELECT event_hour, count(*) AS event_count, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_email) AS users
FROM usage_events GROUP BY event_hour
