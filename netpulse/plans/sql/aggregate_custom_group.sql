-- Routers 172.16.0.1, 10.0.0.1 and 10.0.0.2 aggregated as one entity per slot.
WITH a AS ({aggregate_entity}), i AS ({build_inventory}),
m AS (
  SELECT a.* FROM a JOIN network_elements p ON p.ne_id = a.parent_ne_id
  WHERE upper(trim(p.ne_name)) IN ('172.16.0.1', '10.0.0.1', '10.0.0.2')
)
SELECT 'CUSTOM_GROUP' AS group_name, slot_start, counter,
       CASE kind WHEN 'SUM' THEN sum(value) WHEN 'MIN' THEN min(value) WHEN 'MAX' THEN max(value)
                 WHEN 'COUNT' THEN count(value) ELSE sum(s) / nullif(sum(c), 0) END AS value,
       count(*) AS members
FROM m GROUP BY slot_start, counter, kind
