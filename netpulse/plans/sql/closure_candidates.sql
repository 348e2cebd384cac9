-- Closure rules for '15 MIN' paired with the open alarms of their alarm code and vendor.
WITH c AS (SELECT *, CAST(replace(configuration, '''', '"') AS JSON) AS cfg FROM alert_rules),
r AS (
  SELECT c.alertid, c.vendor, c.cfg ->> '$.alarmIdentifier' AS code FROM c
  JOIN alarm_library l ON l.alarm_identifier = c.cfg ->> '$.alarmIdentifier' AND l.enabled = 1
  WHERE list_contains(CAST(c.cfg -> '$.frequency' AS VARCHAR[]), '15 MIN')
)
SELECT r.alertid, s.alarm_external_id, s.alarm_code, s.entity_name, s.subentity, s.entity_id
FROM alarm_state s JOIN r ON s.alarm_code = r.code AND s.vendor = r.vendor
WHERE s.alarm_status = 'OPEN'
