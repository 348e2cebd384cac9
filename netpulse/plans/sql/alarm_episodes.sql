-- Alarm episodes from the whole event history: a clear closes an episode when an open precedes it.
WITH ev AS ({parse_alarm_messages}),
p AS (
  SELECT alarm_external_id, alarm_code, subentity, entity_id, entity_name, domain, vendor, technology, event_time,
         CASE WHEN severity = 'CLEARED' THEN 1 ELSE 0 END AS kind
  FROM ev GROUP BY ALL
),
w AS (
  SELECT *, lag(kind) OVER k AS prev_kind FROM p
  WINDOW k AS (PARTITION BY alarm_external_id, alarm_code, subentity, entity_id, entity_name, domain, vendor, technology
               ORDER BY event_time, kind)
),
f AS (SELECT *, kind = 1 AND prev_kind = 0 AS effective FROM w WHERE kind = 0 OR (kind = 1 AND prev_kind = 0)),
n AS (
  SELECT *, 1 + coalesce(sum(CAST(effective AS INTEGER)) OVER (
           PARTITION BY alarm_external_id, alarm_code, subentity, entity_id, entity_name, domain, vendor, technology
           ORDER BY event_time, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS episode
  FROM f
)
SELECT alarm_external_id, alarm_code, subentity, entity_id, entity_name, domain, vendor, technology,
       CAST(episode AS INTEGER) AS episode,
       CASE WHEN max(event_time) FILTER (WHERE kind = 1) IS NOT NULL THEN 'CLOSED' ELSE 'OPEN' END AS status,
       min(event_time) FILTER (WHERE kind = 0) AS open_time,
       max(event_time) FILTER (WHERE kind = 1) AS close_time,
       CAST(count(*) FILTER (WHERE kind = 0) AS INTEGER) AS occurrences
FROM n GROUP BY alarm_external_id, alarm_code, subentity, entity_id, entity_name, domain, vendor, technology, episode
