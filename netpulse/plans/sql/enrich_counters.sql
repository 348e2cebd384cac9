-- Deltas with inventory attached by case-folded entity name.
WITH d AS ({counter_delta}), i AS ({build_inventory})
SELECT d.vendor, d.category, d.entity, d.slot_start, d.counter, d.value, i.ne_id, i.parent_ne_id, i.parent_name,
       i.ne_type, i.band, i.ne_status, i.l1_name, i.l2_name, i.l3_name, i.l4_name
FROM d JOIN i ON upper(trim(d.entity)) = i.name_key
