-- One value per entity, counter and slot: mean of numeric samples, else a text value.
WITH s AS ({ingest_snmp_json})
SELECT vendor, category, entity, slot_start, counter, avg(value) AS value,
       CASE WHEN avg(value) IS NULL THEN max(text) END AS text, count(*) AS sample_count
FROM s GROUP BY vendor, category, entity, slot_start, counter
