-- Enabled alert rules for '15 MIN' with their open settings.
WITH c AS (SELECT *, CAST(replace(configuration, '''', '"') AS JSON) AS cfg FROM alert_rules),
k AS (
  SELECT c.*, l.default_severity, l.service_affecting FROM c
  JOIN alarm_library l ON l.alarm_identifier = c.cfg ->> '$.alarmIdentifier' AND l.enabled = 1
  WHERE list_contains(CAST(c.cfg -> '$.frequency' AS VARCHAR[]), '15 MIN')
)
SELECT alertid, cfg ->> '$.alarmIdentifier' AS alarm_identifier, vendor, upper(cfg ->> '$.ruleType') AS rule_type,
       expression,
       CAST(cfg ->> '$.Consistency.Instances' AS INTEGER) AS instances,
       CAST(cfg ->> '$.Consistency.outOfLast' AS INTEGER) AS out_of,
       CAST(cfg ->> '$.startBufferWindow' AS INTEGER) AS buffer_window,
       cfg ->> '$.startBufferFunction' AS buffer_function,
       CASE WHEN upper(trim(default_severity)) = 'EMERGENCY' THEN 'CRITICAL' ELSE upper(trim(default_severity)) END AS severity,
       cfg ->> '$.priority' AS priority,
       service_affecting = 1 AS service_affecting
FROM k
