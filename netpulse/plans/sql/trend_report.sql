-- Hourly interface values of JU_IN_MBPS and JU_ERR_RATE on 2024-03-01 as columns h00..h23.
WITH r AS (
  SELECT DISTINCT ON (nodename, datalevel, frequency, "timestamp") * FROM kpi_records
  WHERE frequency = 'HOURLY' AND datalevel = 'INTERFACE'
),
e AS (
  SELECT nodename, CAST("timestamp" AS TIMESTAMP) AS ts, unnest(map_keys(kpijson)) AS kpi_code, unnest(map_values(kpijson)) AS txt
  FROM r
),
v AS (
  SELECT nodename, kpi_code, hour(ts) AS h,
         CASE WHEN isfinite(TRY_CAST(txt AS DOUBLE))
              THEN CAST(round(CAST(CAST(TRY_CAST(txt AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS value
  FROM e WHERE kpi_code IN ('JU_IN_MBPS', 'JU_ERR_RATE')
    AND ts >= TIMESTAMP '2024-03-01 00:00:00' AND ts < TIMESTAMP '2024-03-02 00:00:00'
)
SELECT nodename, kpi_code,
  max(value) FILTER (WHERE h = 0) AS h00, max(value) FILTER (WHERE h = 1) AS h01, max(value) FILTER (WHERE h = 2) AS h02,
  max(value) FILTER (WHERE h = 3) AS h03, max(value) FILTER (WHERE h = 4) AS h04, max(value) FILTER (WHERE h = 5) AS h05,
  max(value) FILTER (WHERE h = 6) AS h06, max(value) FILTER (WHERE h = 7) AS h07, max(value) FILTER (WHERE h = 8) AS h08,
  max(value) FILTER (WHERE h = 9) AS h09, max(value) FILTER (WHERE h = 10) AS h10, max(value) FILTER (WHERE h = 11) AS h11,
  max(value) FILTER (WHERE h = 12) AS h12, max(value) FILTER (WHERE h = 13) AS h13, max(value) FILTER (WHERE h = 14) AS h14,
  max(value) FILTER (WHERE h = 15) AS h15, max(value) FILTER (WHERE h = 16) AS h16, max(value) FILTER (WHERE h = 17) AS h17,
  max(value) FILTER (WHERE h = 18) AS h18, max(value) FILTER (WHERE h = 19) AS h19, max(value) FILTER (WHERE h = 20) AS h20,
  max(value) FILTER (WHERE h = 21) AS h21, max(value) FILTER (WHERE h = 22) AS h22, max(value) FILTER (WHERE h = 23) AS h23
FROM v GROUP BY nodename, kpi_code
