-- The processing audit after upserting landed file counts.
WITH c AS ({landing_counts}),
u AS (
  SELECT arrival_slot AS audit_time, 'RAW_FILES' AS data_level, 'TRANSPORT' AS domain, feed AS vendor,
         CASE feed WHEN 'ADVA' THEN 'DWDM' WHEN 'TEJAS' THEN 'OTN' WHEN 'JUNIPER' THEN 'IP' WHEN 'CISCO' THEN 'IP' WHEN 'NOKIA' THEN 'IP' END AS technology,
         'LANDING' AS module,
         CASE WHEN feed IN ('ADVA', 'TEJAS') THEN 'NMS' WHEN feed IN ('JUNIPER', 'CISCO', 'NOKIA') THEN 'SNMP' END AS ems_type,
         CAST(files AS INTEGER) AS processed
  FROM c
)
SELECT CAST(a.audit_time AS TIMESTAMP) AS audit_time, a.data_level, a.domain, a.vendor, a.technology, a.module, a.ems_type, a.processed
FROM processing_audit a
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.audit_time = CAST(a.audit_time AS TIMESTAMP) AND u.data_level = a.data_level
                  AND u.domain = a.domain AND u.vendor = a.vendor AND u.technology = a.technology AND u.module = a.module
                  AND u.ems_type = a.ems_type)
UNION ALL SELECT * FROM u
