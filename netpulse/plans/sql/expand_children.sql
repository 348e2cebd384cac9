-- Live children of router 172.16.0.1.
WITH i AS ({build_inventory})
SELECT '172.16.0.1' AS node, ne_id AS child_ne_id, ne_name AS child_name, ne_type AS child_type
FROM i WHERE upper(trim(parent_name)) = '172.16.0.1'
