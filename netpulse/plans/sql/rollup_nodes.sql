-- Element counters rolled up to the parent router per slot.
WITH a AS ({aggregate_entity})
SELECT parent_ne_id, slot_start, counter, kind,
       CASE kind WHEN 'SUM' THEN sum(value) WHEN 'MIN' THEN min(value) WHEN 'MAX' THEN max(value)
                 WHEN 'COUNT' THEN sum(c) ELSE sum(s) / nullif(sum(c), 0) END AS value,
       sum(s) AS s, sum(c) AS c, count(*) AS members
FROM a WHERE parent_ne_id IS NOT NULL GROUP BY parent_ne_id, slot_start, counter, kind
