-- Quarter-hour KPI records of every element with an open alarm and of its children.
WITH a AS (SELECT DISTINCT upper(trim(entity_name)) AS node FROM alarm_state WHERE alarm_status = 'OPEN'),
i AS ({build_inventory}),
n AS (SELECT node FROM a UNION SELECT name_key FROM i WHERE upper(trim(parent_name)) IN (SELECT node FROM a))
SELECT DISTINCT ON (nodename, datalevel, frequency, "timestamp") * FROM kpi_records
WHERE frequency = '15 MIN' AND upper(trim(nodename)) IN (SELECT node FROM n)
