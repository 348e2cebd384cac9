-- Mean of finite stored KPI values per band, day and KPI for on-air elements.
WITH r AS (
  SELECT DISTINCT ON (nodename, datalevel, frequency, "timestamp") * FROM kpi_records WHERE frequency = '15 MIN'
),
v AS (
  SELECT coalesce(metajson['BND'], '') AS bnd, date, unnest(map_keys(kpijson)) AS kpi_code, unnest(map_values(kpijson)) AS txt
  FROM r WHERE metajson['NS'] = 'ONAIR'
)
SELECT bnd, date, kpi_code, avg(TRY_CAST(txt AS DOUBLE)) AS value, count(*) AS samples
FROM v WHERE isfinite(TRY_CAST(txt AS DOUBLE))
GROUP BY bnd, date, kpi_code
