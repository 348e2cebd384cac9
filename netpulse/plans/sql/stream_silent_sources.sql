-- Runs of quarter hours in which a telemetry source that was heard before has no valid line.
WITH h AS (SELECT DISTINCT vendor, upper(trim(entity)) AS entity_key, slot_start FROM ({ingest_snmp_json})),
s AS (
  SELECT *, lead(slot_start) OVER (PARTITION BY vendor, entity_key ORDER BY slot_start) AS heard_again, max(slot_start) OVER () AS latest FROM h
),
m AS (
  SELECT *, CAST((epoch(coalesce(heard_again, latest + INTERVAL 15 MINUTE)) - epoch(slot_start)) / 900 AS BIGINT) - 1 AS missed_slots FROM s
)
SELECT vendor, entity_key, slot_start + INTERVAL 15 MINUTE AS silent_from, heard_again, missed_slots FROM m WHERE missed_slots > 0
