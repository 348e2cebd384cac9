-- The alarm table after clears: OPEN rows close at their earliest clear not before the open time.
WITH ev AS ({parse_alarm_messages}),
c AS (
  SELECT s.alarm_external_id, s.alarm_code, coalesce(s.subentity, '') AS sub, s.entity_id, s.entity_name, s.domain,
         s.vendor, s.technology, min(e.event_time) AS clear_t
  FROM alarm_state s JOIN ev e
    ON e.alarm_external_id IS NOT DISTINCT FROM s.alarm_external_id AND e.alarm_code IS NOT DISTINCT FROM s.alarm_code
   AND e.subentity IS NOT DISTINCT FROM coalesce(s.subentity, '') AND e.entity_id IS NOT DISTINCT FROM s.entity_id
   AND e.entity_name IS NOT DISTINCT FROM s.entity_name AND e.domain IS NOT DISTINCT FROM s.domain
   AND e.vendor IS NOT DISTINCT FROM s.vendor AND e.technology IS NOT DISTINCT FROM s.technology
  WHERE s.alarm_status = 'OPEN' AND e.severity = 'CLEARED' AND e.event_time >= CAST(s.open_time AS TIMESTAMP)
  GROUP BY ALL
)
SELECT s.alarm_external_id, s.alarm_code, s.subentity, s.entity_id, s.entity_name, s.domain, s.vendor, s.technology,
       CASE WHEN c.clear_t IS NOT NULL THEN 'CLOSED' ELSE s.alarm_status END AS alarm_status,
       CASE WHEN c.clear_t IS NOT NULL THEN 'CLEARED' ELSE s.severity END AS severity,
       s.occurrence, CAST(s.open_time AS TIMESTAMP) AS open_time,
       coalesce(c.clear_t, CAST(s.change_time AS TIMESTAMP)) AS change_time,
       coalesce(c.clear_t, CAST(s.closure_time AS TIMESTAMP)) AS closure_time
FROM alarm_state s LEFT JOIN c
  ON c.alarm_external_id IS NOT DISTINCT FROM s.alarm_external_id AND c.alarm_code IS NOT DISTINCT FROM s.alarm_code
 AND c.sub = coalesce(s.subentity, '') AND c.entity_id IS NOT DISTINCT FROM s.entity_id
 AND c.entity_name IS NOT DISTINCT FROM s.entity_name AND c.domain IS NOT DISTINCT FROM s.domain
 AND c.vendor IS NOT DISTINCT FROM s.vendor AND c.technology IS NOT DISTINCT FROM s.technology
