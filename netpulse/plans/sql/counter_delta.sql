-- Per-slot deltas of catalogued cumulative counters; other samples pass through.
WITH samples AS ({ingest_snmp_json}),
collapsed AS (
  SELECT vendor, category, entity, slot_start, counter, avg(value) AS value
  FROM samples GROUP BY vendor, category, entity, slot_start, counter
),
cum AS (SELECT DISTINCT vendor, category_name AS category, raw_file_counter_id AS counter FROM counter_catalog WHERE delta = 1)
SELECT c.vendor, c.category, c.entity, c.slot_start, c.counter,
       CASE WHEN k.counter IS NOT NULL THEN c.value - p.value ELSE c.value END AS value,
       k.counter IS NOT NULL AS is_delta
FROM collapsed c
LEFT JOIN cum k ON k.vendor = c.vendor AND k.category = c.category AND k.counter = c.counter
LEFT JOIN collapsed p ON p.vendor = c.vendor AND p.category = c.category AND p.entity = c.entity
     AND p.counter = c.counter AND p.slot_start = c.slot_start - INTERVAL 900 SECOND
WHERE c.value IS NOT NULL AND (k.counter IS NULL OR (p.value IS NOT NULL AND c.value >= p.value))
