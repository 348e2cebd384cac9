-- Long telemetry samples: one row per valid line and non-null field.
WITH lines AS (
  SELECT source_path, raw,
         coalesce(nullif(raw ->> '$.tags.agent_host', ''), nullif(raw ->> '$.tags.router_ip', '')) AS host,
         json_type(raw, '$.timestamp') AS ts_type, raw ->> '$.timestamp' AS ts_text
  FROM snmp_lines
  WHERE json_valid(raw) AND json_type(raw) = 'OBJECT'
    AND json_type(raw, '$.name') IS NOT NULL AND json_type(raw, '$.tags') = 'OBJECT'
    AND json_type(raw, '$.fields') = 'OBJECT'
), valid AS (
  SELECT *, CASE WHEN ts_type IN ('UBIGINT', 'BIGINT') THEN CAST(ts_text AS BIGINT)
                 WHEN ts_type = 'DOUBLE' THEN CAST(floor(CAST(ts_text AS DOUBLE)) AS BIGINT)
                 WHEN ts_type = 'VARCHAR' AND regexp_full_match(trim(ts_text), '[0-9]+') THEN CAST(trim(ts_text) AS BIGINT) END AS epoch
  FROM lines WHERE host IS NOT NULL
), vals AS (
  SELECT v.*, e.key AS counter, e.value AS jv FROM valid v, json_each(v.raw, '$.fields') AS e WHERE v.epoch IS NOT NULL
)
SELECT upper(regexp_extract(source_path, '^[A-Za-z0-9+.-]+://[^/]+/([^/]+)/', 1)) AS vendor,
       CASE WHEN upper(raw ->> '$.name') = 'SNMP' THEN 'DEVICE' ELSE upper(raw ->> '$.name') END AS category,
       host,
       CASE WHEN raw ->> '$.tags.ifDescr' IS NOT NULL
            THEN host || '_' || trim(split_part(raw ->> '$.tags.ifDescr', ',', 1)) ELSE host END AS entity,
       make_timestamp(epoch * 1000000) AS ts,
       make_timestamp((epoch - epoch % 900) * 1000000) AS slot_start,
       TRY_STRPTIME(regexp_extract(source_path, '/(?:date=)?(\d{8})/(?:time=)?(\d{4})/', 1)
                    || regexp_extract(source_path, '/(?:date=)?(\d{8})/(?:time=)?(\d{4})/', 2), '%Y%m%d%H%M') AS arrival_slot,
       counter,
       CASE WHEN isfinite(TRY_CAST(jv ->> '$' AS DOUBLE)) THEN TRY_CAST(jv ->> '$' AS DOUBLE) END AS value,
       CASE WHEN NOT coalesce(isfinite(TRY_CAST(jv ->> '$' AS DOUBLE)), false)
             AND (jv ->> '$') NOT IN ('', 'null', '-') THEN jv ->> '$' END AS text
FROM vals
WHERE json_type(jv) <> 'NULL'
