-- The inventory snapshot rows for 2024-03-01.
WITH i AS ({build_inventory}), e AS (SELECT ne_id, pm_emsid, latitude, longitude FROM network_elements)
SELECT i.ne_id AS neid, i.ne_name AS nam, i.ne_type AS net, i.ne_status AS ns, i.band AS bnd, i.parent_name AS h1,
       i.parent_ne_id AS h1_neid, i.l1_name AS l1, i.l2_name AS l2, i.l3_name AS l3, i.l4_name AS l4,
       map_from_entries(list_filter([{'k': 'pm_emsid', 'v': e.pm_emsid}, {'k': 'latitude', 'v': CAST(e.latitude AS VARCHAR)},
                                     {'k': 'longitude', 'v': CAST(e.longitude AS VARCHAR)}], lambda x: x.v IS NOT NULL)) AS attrs,
       '20240301' AS date
FROM i JOIN e USING (ne_id)
