-- Files with event occurrences loaded more than once.
WITH o AS (SELECT source_file, batch_line, event_pos, count(*) AS copies FROM usage_events GROUP BY ALL)
SELECT source_file, sum(copies)::BIGINT AS row_count, count(*) AS distinct_events,
       (sum(copies) - count(*))::BIGINT AS extra_rows, max(copies) AS max_copies
FROM o GROUP BY source_file HAVING max(copies) > 1
