-- Quarter-hour interface values of JU_IN_MBPS and JU_ERR_RATE in blocks of 24 times.
WITH r AS (
  SELECT DISTINCT ON (nodename, datalevel, frequency, "timestamp") * FROM kpi_records
  WHERE frequency = '15 MIN' AND datalevel = 'INTERFACE'
),
n AS (SELECT t, row_number() OVER (ORDER BY t) - 1 AS i FROM (SELECT DISTINCT "timestamp" AS t FROM r)),
axis AS (SELECT t, i // 24 + 1 AS block, i % 24 + 1 AS place FROM n),
e AS (SELECT nodename, "timestamp" AS t, unnest(map_keys(kpijson)) AS kpi_code, unnest(map_values(kpijson)) AS txt FROM r),
v AS (
  SELECT nodename, t, kpi_code,
         CASE WHEN isfinite(TRY_CAST(txt AS DOUBLE))
              THEN CAST(round(CAST(CAST(TRY_CAST(txt AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS value
  FROM e WHERE kpi_code IN ('JU_IN_MBPS', 'JU_ERR_RATE')
),
s AS (SELECT DISTINCT nodename, kpi_code FROM v),
g AS (SELECT nodename, kpi_code, block, place, t FROM s CROSS JOIN axis)
SELECT nodename, kpi_code, CAST(block AS INT) AS block, min(t) AS first_time,
       max(value) FILTER (WHERE place = 1) AS c01, max(value) FILTER (WHERE place = 2) AS c02, max(value) FILTER (WHERE place = 3) AS c03,
       max(value) FILTER (WHERE place = 4) AS c04, max(value) FILTER (WHERE place = 5) AS c05, max(value) FILTER (WHERE place = 6) AS c06,
       max(value) FILTER (WHERE place = 7) AS c07, max(value) FILTER (WHERE place = 8) AS c08, max(value) FILTER (WHERE place = 9) AS c09,
       max(value) FILTER (WHERE place = 10) AS c10, max(value) FILTER (WHERE place = 11) AS c11, max(value) FILTER (WHERE place = 12) AS c12,
       max(value) FILTER (WHERE place = 13) AS c13, max(value) FILTER (WHERE place = 14) AS c14, max(value) FILTER (WHERE place = 15) AS c15,
       max(value) FILTER (WHERE place = 16) AS c16, max(value) FILTER (WHERE place = 17) AS c17, max(value) FILTER (WHERE place = 18) AS c18,
       max(value) FILTER (WHERE place = 19) AS c19, max(value) FILTER (WHERE place = 20) AS c20, max(value) FILTER (WHERE place = 21) AS c21,
       max(value) FILTER (WHERE place = 22) AS c22, max(value) FILTER (WHERE place = 23) AS c23, max(value) FILTER (WHERE place = 24) AS c24
FROM g LEFT JOIN v USING (nodename, kpi_code, t) GROUP BY nodename, kpi_code, block
