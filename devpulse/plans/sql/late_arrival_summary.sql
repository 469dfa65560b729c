-- Rows delivered more than an hour after they happened, per event date.
WITH d AS (SELECT event_date, batch_timestamp_ms - epoch_ms(event_timestamp) AS delay FROM usage_events)
SELECT event_date, count(*) AS events, count(*) FILTER (WHERE delay > 3600000) AS late_events,
       max(delay) AS max_delay_ms
FROM d GROUP BY event_date
