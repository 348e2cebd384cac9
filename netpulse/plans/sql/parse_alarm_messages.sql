-- Typed alarm events, one per distinct broker record with a valid payload.
WITH m AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM alarm_messages
),
v AS (
  SELECT * FROM m
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND trim(coalesce(payload ->> '$.alarmExternalId', '')) <> ''
    AND trim(coalesce(payload ->> '$.alarmCode', '')) <> ''
    AND trim(coalesce(payload ->> '$.severity', '')) <> ''
    AND TRY_CAST(payload ->> '$.eventTime' AS DOUBLE) IS NOT NULL
)
SELECT kafka_offset, payload ->> '$.alarmExternalId' AS alarm_external_id, payload ->> '$.alarmCode' AS alarm_code,
       coalesce(payload ->> '$.subentity', '') AS subentity,
       CASE WHEN regexp_full_match(trim(payload ->> '$.entityId'), '-?[0-9]+') THEN CAST(trim(payload ->> '$.entityId') AS BIGINT) END AS entity_id,
       trim(payload ->> '$.entityName') AS entity_name, payload ->> '$.domain' AS domain, payload ->> '$.vendor' AS vendor,
       payload ->> '$.technology' AS technology, upper(trim(payload ->> '$.severity')) AS severity,
       make_timestamp(CAST(TRY_CAST(payload ->> '$.eventTime' AS DOUBLE) AS BIGINT) * 1000) AS event_time,
       make_timestamp(CAST(TRY_CAST(payload ->> '$.openTime' AS DOUBLE) AS BIGINT) * 1000) AS open_time,
       CAST(kafka_ts AS TIMESTAMP) AS kafka_ts, topic, kafka_partition
FROM v
