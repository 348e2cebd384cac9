-- Pipe-delimited optical export lines to samples, one counter per line.
WITH l AS (
  SELECT raw, string_split(raw, '|') AS f FROM csv_lines
  WHERE starts_with(source_path, 'sftp://nms-adva/') AND NOT starts_with(raw, '#') AND trim(raw) <> ''
    AND NOT starts_with(raw, 'Connection|')
),
k AS (SELECT *, CASE WHEN contains(f[7], 'OM-') THEN regexp_extract(f[7], '^(.*)-[^-]*$', 1) ELSE f[7] END AS ent FROM l WHERE len(f) = 9)
SELECT 'OTN_PM' AS category,
       upper(trim(regexp_replace(f[6], '[()]', '', 'g'))) || '_' || upper(trim(regexp_replace(ent, '[()]', '', 'g'))) AS entity,
       CAST(TRY_STRPTIME(f[8] || '+0530', '%Y%m%d%H%M%S%z') AS TIMESTAMP) AS period_end,
       upper(trim(regexp_replace(f[3], '[()]', '', 'g'))) AS counter,
       CASE WHEN trim(f[9]) <> '' THEN TRY_CAST(trim(f[9]) AS DOUBLE) END AS value
FROM k WHERE regexp_full_match(f[8], '\d{14}') AND TRY_STRPTIME(f[8] || '+0530', '%Y%m%d%H%M%S%z') IS NOT NULL
