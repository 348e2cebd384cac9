-- Live, named elements with parent name and geography names.
SELECT e.ne_id, trim(e.ne_name) AS ne_name, upper(trim(e.ne_name)) AS name_key, e.ne_type, e.vendor, e.technology,
       e.ne_status, e.band, e.parent_ne_id_fk AS parent_ne_id, trim(p.ne_name) AS parent_name,
       trim(g1.geo_name) AS l1_name, trim(g2.geo_name) AS l2_name, trim(g3.geo_name) AS l3_name, trim(g4.geo_name) AS l4_name
FROM network_elements e
LEFT JOIN network_elements p ON p.ne_id = e.parent_ne_id_fk
LEFT JOIN geographies g1 ON g1.geo_id = e.geography_l1_id_fk
LEFT JOIN geographies g2 ON g2.geo_id = e.geography_l2_id_fk
LEFT JOIN geographies g3 ON g3.geo_id = e.geography_l3_id_fk
LEFT JOIN geographies g4 ON g4.geo_id = e.geography_l4_id_fk
WHERE e.deleted = 0 AND e.ne_name IS NOT NULL AND trim(e.ne_name) <> ''
