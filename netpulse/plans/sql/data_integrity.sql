-- Received, delayed or not received per live router or interface and quarter hour of 1-2 March 2024.
WITH l AS (
  SELECT source_path, CASE WHEN json_valid(raw) AND json_type(CASE WHEN json_valid(raw) THEN raw END) = 'OBJECT'
                           THEN CAST(raw AS JSON) END AS j
  FROM snmp_lines
),
v AS (
  SELECT source_path, j,
         coalesce(nullif(j ->> '$.tags.agent_host', ''), nullif(j ->> '$.tags.router_ip', '')) AS host,
         json_type(j, '$.timestamp') AS ts_type, j ->> '$.timestamp' AS ts_text,
         (SELECT count(*) FROM json_each(j, '$.fields') e WHERE e.type <> 'NULL') AS live_fields
  FROM l
  WHERE j IS NOT NULL AND json_type(j, '$.name') IS NOT NULL AND json_type(j, '$.tags') = 'OBJECT'
    AND json_type(j, '$.fields') = 'OBJECT'
),
e AS (
  SELECT *, CASE WHEN ts_type IN ('UBIGINT', 'BIGINT') THEN CAST(ts_text AS BIGINT)
                 WHEN ts_type = 'DOUBLE' THEN CAST(floor(CAST(ts_text AS DOUBLE)) AS BIGINT)
                 WHEN ts_type = 'VARCHAR' AND regexp_full_match(trim(ts_text), '[0-9]+') THEN CAST(trim(ts_text) AS BIGINT) END AS epoch
  FROM v WHERE host IS NOT NULL AND live_fields > 0
),
lines AS (
  SELECT upper(trim(CASE WHEN j ->> '$.tags.ifDescr' IS NOT NULL
                         THEN host || '_' || trim(split_part(j ->> '$.tags.ifDescr', ',', 1)) ELSE host END)) AS name_key,
         make_timestamp((epoch - epoch % 900) * 1000000) AS slot_start,
         TRY_STRPTIME(regexp_extract(source_path, '/(?:date=)?(\d{8})/(?:time=)?(\d{4})/', 1)
                      || regexp_extract(source_path, '/(?:date=)?(\d{8})/(?:time=)?(\d{4})/', 2), '%Y%m%d%H%M') AS arrival_slot
  FROM e WHERE epoch IS NOT NULL
),
summary AS (
  SELECT name_key, slot_start, count(*) AS lines,
         bool_or(arrival_slot <= slot_start + INTERVAL 900 SECOND) AS on_time,
         bool_or(arrival_slot > slot_start + INTERVAL 900 SECOND) AS late
  FROM lines GROUP BY name_key, slot_start
),
i AS (SELECT * FROM ({build_inventory}) WHERE ne_type IN ('ROUTER', 'INTERFACE') AND upper(vendor) IN ('JUNIPER', 'CISCO', 'NOKIA')),
g AS (SELECT unnest(range(TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-03-03 00:00:00', INTERVAL 15 MINUTE)) AS slot_start)
SELECT i.ne_id, g.slot_start,
       CASE WHEN s.on_time THEN 'RECEIVED' WHEN s.late THEN 'DELAYED' ELSE 'NOT_RECEIVED' END AS status,
       coalesce(s.lines, 0) AS lines
FROM i CROSS JOIN g LEFT JOIN summary s ON s.name_key = i.name_key AND s.slot_start = g.slot_start
