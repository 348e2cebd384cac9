-- Juniper five-minute counters rolled up to quarter hours with each counter's time aggregation.
WITH l AS (
  SELECT source_path, CASE WHEN json_valid(raw) AND json_type(CASE WHEN json_valid(raw) THEN raw END) = 'OBJECT'
                           THEN CAST(raw AS JSON) END AS j
  FROM snmp_lines
  WHERE upper(regexp_extract(source_path, '^[A-Za-z0-9+.-]+://[^/]+/([^/]+)/', 1)) = 'JUNIPER'
),
v AS (
  SELECT j, coalesce(nullif(j ->> '$.tags.agent_host', ''), nullif(j ->> '$.tags.router_ip', '')) AS host,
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
s AS (
  SELECT j, upper(j ->> '$.name') AS category,
         CASE WHEN j ->> '$.tags.ifName' IS NOT NULL THEN host || '_' || (j ->> '$.tags.ifName') ELSE host END AS entity,
         epoch + CASE WHEN epoch % 60 >= 30 THEN 60 ELSE 0 END AS r
  FROM e WHERE epoch IS NOT NULL
),
q AS (SELECT j, category, entity, make_timestamp(((r - r % 300) - (r - r % 300) % 900) * 1000000) AS quarter FROM s),
f AS (SELECT q.category, q.entity, q.quarter, x.key AS counter, x.value ->> '$' AS txt
      FROM q, json_each(q.j, '$.fields') x WHERE x.type <> 'NULL'),
t AS (SELECT q.category, q.entity, q.quarter, x.key AS counter, x.value ->> '$' AS txt
      FROM q, json_each(q.j, '$.tags') x
      WHERE x.type <> 'NULL' AND NOT EXISTS (SELECT 1 FROM json_each(q.j, '$.fields') y WHERE y.key = x.key AND y.type <> 'NULL')),
vals AS (
  SELECT category, entity, quarter, counter, TRY_CAST(txt AS DOUBLE) AS value FROM (SELECT * FROM f UNION ALL SELECT * FROM t)
  WHERE isfinite(TRY_CAST(txt AS DOUBLE))
),
k AS (
  SELECT category_name AS cat_key, raw_file_counter_id AS counter, coalesce(upper(time_aggregation), 'AVG') AS tk
  FROM counter_catalog WHERE upper(vendor) = 'JUNIPER'
),
j2 AS (
  SELECT vals.*, coalesce(k.tk, 'AVG') AS tk FROM vals
  LEFT JOIN k ON k.cat_key = CASE WHEN vals.category = 'SNMP' THEN 'DEVICE' ELSE vals.category END AND k.counter = vals.counter
)
SELECT category, entity, quarter, counter,
       CASE tk WHEN 'SUM' THEN sum(value) WHEN 'MIN' THEN min(value) WHEN 'MAX' THEN max(value) WHEN 'COUNT' THEN count(value)
               WHEN 'AVG' THEN avg(value) WHEN 'EXCLUDE_ZERO_AVG' THEN avg(value) FILTER (WHERE value <> 0) END AS value
FROM j2 GROUP BY category, entity, quarter, counter, tk
