-- Sources reaching 50 events in an epoch-aligned 600 s window.
WITH ev AS ({parse_alarm_messages}),
c AS (
  SELECT entity_name AS source, make_timestamp(CAST(epoch(event_time) - epoch(event_time) % 600 AS BIGINT) * 1000000) AS window_start,
         count(*) AS events
  FROM ev GROUP BY 1, 2
),
s AS (SELECT source, min(events) AS min_events, max(events) AS max_events FROM c GROUP BY source)
SELECT c.source, c.window_start, c.events, 'BLACKLISTED' AS status, s.min_events, s.max_events
FROM c JOIN s ON c.source IS NOT DISTINCT FROM s.source WHERE c.events >= 50
