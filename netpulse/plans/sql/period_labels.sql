-- Local labels (UTC+05:30) for every stored timestamp.
WITH t AS (SELECT DISTINCT CAST("timestamp" AS TIMESTAMP) AS t FROM kpi_records),
l AS (SELECT t, t + INTERVAL 330 MINUTE AS loc FROM t)
SELECT t, strftime(loc, '%d/%m/%Y') AS date_label, strftime(loc, '%H:%M') AS time_label,
       'W' || lpad(CAST(week(loc) AS VARCHAR), 2, '0') || '-' || CAST(isoyear(loc) AS VARCHAR) AS week_label,
       strftime(CAST(loc AS DATE) - CAST(isodow(loc) - 1 AS INTEGER), '%d/%m/%Y') || ' - '
         || strftime(CAST(loc AS DATE) + CAST(7 - isodow(loc) AS INTEGER), '%d/%m/%Y') AS week_range,
       strftime(loc, '%b-%Y') AS month_label, strftime(loc, '%Y') AS year_label
FROM l
