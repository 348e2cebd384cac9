-- Each stored KPI value against the mean of the previous four slots. Rounding is half away from
-- zero on the decimal value of the double (its shortest text form), as the KPI store prints it.
WITH r AS (SELECT DISTINCT ON (nodename, datalevel, frequency, "timestamp") * FROM kpi_records WHERE frequency = '15 MIN'),
v AS (
  SELECT nodename, datalevel, CAST("timestamp" AS TIMESTAMP) AS "timestamp", unnest(map_keys(kpijson)) AS kpi_code,
         unnest(map_values(kpijson)) AS txt FROM r
),
x AS (SELECT nodename, datalevel, "timestamp", kpi_code, CAST(round(CAST(CAST(TRY_CAST(txt AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS cur FROM v WHERE isfinite(TRY_CAST(txt AS DOUBLE))),
b AS (
  SELECT *, sum(CAST(round(cur * 10000) AS HUGEINT)) OVER w AS units, count(cur) OVER w AS n FROM x
  WINDOW w AS (PARTITION BY nodename, datalevel, kpi_code ORDER BY "timestamp"
               RANGE BETWEEN INTERVAL 3600 SECOND PRECEDING AND INTERVAL 900 SECOND PRECEDING)
),
m AS (
  -- the mean in units of 0.0001, rounded half away from zero with integer arithmetic
  SELECT *, CASE WHEN n > 0 THEN sign(units) * ((2 * abs(units) + n) // (2 * n)) / 10000.0 END AS base FROM b
)
SELECT nodename, datalevel, "timestamp", kpi_code, cur, base,
       CAST(round(CAST(CAST(CASE WHEN base IS NULL THEN NULL WHEN base = 0 THEN CASE WHEN cur = 0 THEN 0.0 ELSE 100.0 END
                  ELSE (cur - base) / base * 100 END AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS change_pct
FROM m
