-- Wide optical export lines to long samples: one row per data line and numeric counter cell.
WITH r AS (SELECT * FROM csv_lines WHERE starts_with(source_path, 'sftp://nms-tejas/')),
h AS (SELECT source_path, min(raw) AS header FROM r WHERE line_no = 1 GROUP BY source_path),
c AS (
  SELECT r.source_path, string_split(r.raw, ',') AS cells, string_split(h.header, ',') AS names
  FROM r JOIN h USING (source_path) WHERE r.line_no > 1 AND trim(r.raw) <> ''
),
p AS (
  SELECT *, trim(cells[3]) AS et FROM c
),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(et, '[A-Za-z]{3} [A-Za-z]{3} +\d{1,2} \d{2}:\d{2}:\d{2} IST \d{4}')
           THEN TRY_STRPTIME(regexp_replace(regexp_replace(et, '^[A-Za-z]{3} ', ''), ' +', ' ', 'g'), '%b %d %H:%M:%S IST %Y')
         WHEN regexp_full_match(et, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
           THEN TRY_STRPTIME(et, '%d-%m-%Y %H:%M:%S') END AS local_t
  FROM p
),
u AS (SELECT t.*, unnest(range(4, len(names) + 1)) AS i FROM t WHERE local_t IS NOT NULL)
SELECT regexp_extract(regexp_extract(source_path, '([^/]+)$', 1), 'PMReport_([^_]+)_', 1) AS category,
       trim(cells[1]) || '_' || trim(cells[2]) AS entity,
       local_t - INTERVAL 330 MINUTE AS period_end,
       trim(names[i]) AS counter,
       TRY_CAST(trim(cells[i]) AS DOUBLE) AS value
FROM u WHERE isfinite(TRY_CAST(trim(cells[i]) AS DOUBLE))
