-- Interface totals per slot by band, on-air status and both.
WITH a AS (SELECT *, coalesce(ne_status = 'ONAIR', false) AS onair FROM ({aggregate_entity}) WHERE category = 'INTERFACE'),
g AS (
  SELECT vendor, 'BAND' AS grouping, band, CAST(NULL AS BOOLEAN) AS onair, slot_start, counter, kind, value, s, c FROM a WHERE band IS NOT NULL
  UNION ALL SELECT vendor, 'STATUS', CAST(NULL AS VARCHAR), onair, slot_start, counter, kind, value, s, c FROM a
  UNION ALL SELECT vendor, 'BAND_STATUS', band, onair, slot_start, counter, kind, value, s, c FROM a WHERE band IS NOT NULL
)
SELECT vendor, grouping, band, onair, slot_start, counter,
       CASE kind WHEN 'SUM' THEN sum(value) WHEN 'MIN' THEN min(value) WHEN 'MAX' THEN max(value)
                 WHEN 'COUNT' THEN count(value) ELSE sum(s) / nullif(sum(c), 0) END AS value
FROM g GROUP BY vendor, grouping, band, onair, slot_start, counter, kind
