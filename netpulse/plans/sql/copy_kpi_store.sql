-- The KPI store copied into an empty keyed store: one row per key.
SELECT nodename, domain, vendor, technology, datalevel, frequency, date, CAST("timestamp" AS TIMESTAMP) AS "timestamp",
       networktype, kpijson, metajson
FROM (SELECT DISTINCT ON (nodename, datalevel, frequency, "timestamp") * FROM kpi_records)
