-- Landed files, lines and distinct lines per feed and arrival slot.
WITH rows AS (
  SELECT source_path, line_no, upper(regexp_extract(source_path, '^[A-Za-z0-9+.-]+://[^/]+/([^/]+)/', 1)) AS feed FROM snmp_lines
  UNION ALL
  SELECT source_path, line_no, CASE regexp_extract(source_path, '^[A-Za-z0-9+.-]+://([^/]+)/', 1)
                                 WHEN 'nms-adva' THEN 'ADVA' WHEN 'nms-tejas' THEN 'TEJAS' END FROM csv_lines
)
SELECT feed,
       TRY_STRPTIME(regexp_extract(source_path, '/(?:date=)?(\d{8})/(?:time=)?(\d{4})/', 1)
                    || regexp_extract(source_path, '/(?:date=)?(\d{8})/(?:time=)?(\d{4})/', 2), '%Y%m%d%H%M') AS arrival_slot,
       count(DISTINCT source_path) AS files, count(*) AS lines, count(DISTINCT (source_path, line_no)) AS distinct_lines
FROM rows GROUP BY 1, 2
