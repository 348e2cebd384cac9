-- Quarter-hour store rows of the last day up to the latest quarter-hour slot (start exclusive).
WITH r AS (SELECT * FROM kpi_records WHERE frequency = '15 MIN'),
e AS (SELECT max("timestamp") AS t_end FROM r)
SELECT nodename, domain, vendor, technology, datalevel, frequency, date, CAST("timestamp" AS TIMESTAMP) AS "timestamp",
       networktype, kpijson, metajson
FROM (SELECT DISTINCT ON (nodename, datalevel, frequency, "timestamp") r.* FROM r, e
      WHERE r."timestamp" > e.t_end - INTERVAL 1 DAY AND r."timestamp" <= e.t_end)
