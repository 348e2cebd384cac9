-- With no selection lists every live element is in scope.
SELECT ne_id, ne_name, ne_type, parent_name FROM ({build_inventory})
