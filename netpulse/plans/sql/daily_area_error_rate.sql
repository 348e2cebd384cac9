-- Daily interface error rate per vendor for areas, zones and the whole network.
WITH deltas AS ({counter_delta}),
inv AS ({build_inventory}),
e AS (
  SELECT d.vendor, CAST(d.slot_start AS DATE) AS day,
         CASE WHEN d.counter IN ('ifInErrors', 'ifOutErrors') THEN d.value ELSE 0 END AS err,
         CASE WHEN d.counter IN ('ifInUcastPkts', 'ifInErrors') THEN d.value ELSE 0 END AS pkt,
         i.l1_name, i.l2_name, i.l3_name, i.l4_name
  FROM deltas d JOIN inv i ON upper(trim(d.entity)) = i.name_key
  WHERE d.category = 'INTERFACE' AND d.counter IN ('ifInErrors', 'ifOutErrors', 'ifInUcastPkts')
),
lv AS (
  SELECT vendor, 'L4' AS level, l4_name AS area, day, err, pkt FROM e WHERE l4_name IS NOT NULL
  UNION ALL SELECT vendor, 'L3', l3_name, day, err, pkt FROM e WHERE l3_name IS NOT NULL
  UNION ALL SELECT vendor, 'L2', l2_name, day, err, pkt FROM e WHERE l2_name IS NOT NULL
  UNION ALL SELECT vendor, 'L1', l1_name, day, err, pkt FROM e WHERE l1_name IS NOT NULL
  UNION ALL SELECT vendor, 'L0', 'ALL', day, err, pkt FROM e
)
SELECT vendor, level, area, day, sum(err) AS errors, sum(pkt) AS packets,
       CASE WHEN sum(pkt) = 0 THEN NULL ELSE 100 * sum(err) / sum(pkt) END AS error_rate
FROM lv GROUP BY vendor, level, area, day
