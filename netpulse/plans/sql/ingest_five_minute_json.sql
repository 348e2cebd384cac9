-- Five-minute feed rows: entity from ifName, tags and fields as text values, slot rounded then floored.
WITH l AS (
  SELECT CASE WHEN json_valid(raw) AND json_type(CASE WHEN json_valid(raw) THEN raw END) = 'OBJECT'
              THEN CAST(raw AS JSON) END AS j, row_number() OVER () AS rid
  FROM snmp_lines
),
v AS (
  SELECT rid, j, coalesce(nullif(j ->> '$.tags.agent_host', ''), nullif(j ->> '$.tags.router_ip', '')) AS host,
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
s AS (SELECT *, epoch + CASE WHEN epoch % 60 >= 30 THEN 60 ELSE 0 END AS r FROM e WHERE epoch IS NOT NULL),
kv AS (
  SELECT s.rid, x.key AS k, x.value ->> '$' AS v FROM s, json_each(s.j, '$.fields') x WHERE x.type <> 'NULL'
  UNION ALL
  SELECT s.rid, x.key, x.value ->> '$' FROM s, json_each(s.j, '$.tags') x
  WHERE x.type <> 'NULL' AND NOT EXISTS (SELECT 1 FROM json_each(s.j, '$.fields') y WHERE y.key = x.key AND y.type <> 'NULL')
),
m AS (SELECT rid, map_from_entries(list({'k': k, 'v': v})) AS counters FROM kv GROUP BY rid)
SELECT upper(s.j ->> '$.name') AS category,
       CASE WHEN s.j ->> '$.tags.ifName' IS NOT NULL THEN s.host || '_' || (s.j ->> '$.tags.ifName') ELSE s.host END AS entity,
       make_timestamp((s.r - s.r % 300) * 1000000) AS slot_start,
       m.counters
FROM s JOIN m USING (rid)
