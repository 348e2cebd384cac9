-- Slots present per node, level, frequency and day against the slots expected.
WITH r AS (
  SELECT DISTINCT ON (nodename, datalevel, frequency, "timestamp") * FROM kpi_records
),
e AS (
  SELECT nodename, datalevel, frequency, date, "timestamp",
         (SELECT count(*) FROM (SELECT unnest(map_values(kpijson)) AS v)
           WHERE NOT coalesce(isfinite(TRY_CAST(v AS DOUBLE)), false)) AS empties
  FROM r
)
SELECT nodename, datalevel, frequency, date,
       CAST(CASE frequency WHEN '15 MIN' THEN 96 WHEN 'HOURLY' THEN 24 WHEN '5 MIN' THEN 288 WHEN 'DAILY' THEN 1 END AS INTEGER) AS expected,
       count(DISTINCT "timestamp") AS present,
       100.0 * count(DISTINCT "timestamp") / CASE frequency WHEN '15 MIN' THEN 96 WHEN 'HOURLY' THEN 24 WHEN '5 MIN' THEN 288 WHEN 'DAILY' THEN 1 END AS complete_pct,
       sum(empties) AS empty_values
FROM e GROUP BY nodename, datalevel, frequency, date
