-- Tier-4 areas under area 101.
WITH RECURSIVE d(root_id, geo_id, geo_name, tier, depth) AS (
  SELECT geo_id, geo_id, trim(geo_name), tier, 0 FROM geographies WHERE geo_id = 101
  UNION ALL
  SELECT d.root_id, g.geo_id, trim(g.geo_name), g.tier, d.depth + 1 FROM d JOIN geographies g ON g.parent_geo_id = d.geo_id
  WHERE d.depth < 10
)
SELECT DISTINCT root_id, geo_id, geo_name, tier FROM d WHERE tier = 4
