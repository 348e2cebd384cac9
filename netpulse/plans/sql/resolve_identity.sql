-- The inventory element of every fault event: by interface name, then element id, then element name.
WITH e AS ({parse_alarm_messages}),
i AS ({build_inventory}),
m AS (
  SELECT topic, kafka_partition, kafka_offset,
         (SELECT min(ne_id) FROM i WHERE trim(e.subentity) <> '' AND name_key = upper(trim(e.entity_name)) || '_' || upper(trim(e.subentity))) AS child,
         (SELECT min(ne_id) FROM i WHERE ne_id = e.entity_id) AS own,
         (SELECT min(ne_id) FROM i WHERE name_key = upper(trim(e.entity_name))) AS named
  FROM e
)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN child IS NOT NULL THEN 'CHILD' WHEN own IS NOT NULL THEN 'ID' WHEN named IS NOT NULL THEN 'NAME' ELSE 'NONE' END AS matched_by,
       i.ne_id, ne_name, ne_type, parent_ne_id, coalesce(l1_name, '-') AS l1,
       CASE WHEN l1_name IS NULL THEN '-' ELSE coalesce(l2_name, '-') END AS l2,
       CASE WHEN l2_name IS NULL THEN '-' ELSE coalesce(l3_name, '-') END AS l3,
       CASE WHEN l3_name IS NULL THEN '-' ELSE coalesce(l4_name, '-') END AS l4
FROM m LEFT JOIN i ON i.ne_id = coalesce(child, own, named)
