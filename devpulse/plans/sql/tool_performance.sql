-- Tool results per tool with at least 20 runs.
SELECT tool_name, count(*) AS runs,
       round(avg(CASE WHEN success THEN 1.0 WHEN NOT success THEN 0.0 END), 4) AS success_rate,
       round(avg(duration_ms), 2) AS avg_duration_ms, max(duration_ms) AS max_duration_ms
FROM usage_events
WHERE event_body = 'devassist.tool_result' AND tool_name IS NOT NULL
GROUP BY tool_name HAVING count(*) >= 20
