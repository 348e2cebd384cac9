-- Traffic variables over elements with given attributes, per router and slot.
WITH a AS ({aggregate_entity}),
m AS (
  SELECT 'IN_ALL' AS variable, * FROM a WHERE counter = 'ifHCInOctets'
  UNION ALL SELECT 'IN_10G', * FROM a WHERE counter = 'ifHCInOctets' AND band = '10G'
  UNION ALL SELECT 'IN_FAST_ONAIR', * FROM a WHERE counter = 'ifHCInOctets' AND band IN ('10G', '100G') AND ne_status = 'ONAIR'
  UNION ALL SELECT 'UTIL_ONAIR', * FROM a WHERE counter = 'ifInUtil' AND ne_status = 'ONAIR'
)
SELECT parent_ne_id, slot_start, variable,
       CASE kind WHEN 'SUM' THEN sum(value) WHEN 'MIN' THEN min(value) WHEN 'MAX' THEN max(value) WHEN 'COUNT' THEN sum(c)
                 ELSE sum(s) / nullif(sum(c), 0) END AS value,
       count(*) AS members
FROM m WHERE parent_ne_id IS NOT NULL GROUP BY parent_ne_id, slot_start, variable, kind
