-- Audit slots each feed should have recorded on 2024-03-01 but has not.
WITH t AS (
  SELECT DISTINCT data_level, domain, vendor, technology, module, ems_type, audit_time FROM processing_audit
),
g AS (
  SELECT *, epoch(audit_time) - epoch(lag(audit_time) OVER (PARTITION BY data_level, domain, vendor, technology, module, ems_type ORDER BY audit_time)) AS gap FROM t
),
c AS (
  SELECT data_level, domain, vendor, technology, module, ems_type, gap, count(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY ALL
),
w AS (
  SELECT data_level, domain, vendor, technology, module, ems_type, arg_max(gap, n * 1e12 - gap) AS width FROM c GROUP BY ALL
),
f AS (
  SELECT DISTINCT t.data_level, t.domain, t.vendor, t.technology, t.module, t.ems_type, coalesce(w.width, 86400) AS width
  FROM t LEFT JOIN w USING (data_level, domain, vendor, technology, module, ems_type)
),
x AS (
  SELECT f.*, make_timestamp(CAST(epoch(TIMESTAMP '2024-03-01 00:00:00') + i * width AS BIGINT) * 1000000) AS missing_slot
  FROM f, range(0, CAST(ceil(86400 / width) AS BIGINT)) AS r(i)
)
SELECT data_level, domain, vendor, technology, module, ems_type, missing_slot FROM x
WHERE NOT EXISTS (
  SELECT 1 FROM t WHERE t.data_level = x.data_level AND t.domain = x.domain AND t.vendor = x.vendor
    AND t.technology = x.technology AND t.module = x.module AND t.ems_type = x.ems_type
    AND CAST(t.audit_time AS TIMESTAMP) = x.missing_slot
)
