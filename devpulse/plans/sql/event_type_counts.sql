-- Rows per raw event body.
SELECT event_body, count(*) AS cnt FROM usage_events GROUP BY event_body
