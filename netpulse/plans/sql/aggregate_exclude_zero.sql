-- Mean of non-zero BGP-down-peer values per area and slot, with the non-null member count.
WITH e AS ({enrich_counters}),
k AS (SELECT DISTINCT vendor, category_name AS category, raw_file_counter_id AS counter FROM counter_catalog WHERE attribute = 0)
SELECT e.l4_name, e.slot_start, avg(e.value) FILTER (WHERE e.value <> 0) AS value, count(e.value) AS members
FROM e JOIN k USING (vendor, category, counter)
WHERE e.category = 'DEVICE' AND e.counter = 'bgpDownPeers' AND e.l4_name IS NOT NULL
GROUP BY e.l4_name, e.slot_start
