-- Daily handovers from every radio cell to each of its neighbours.
WITH r AS (SELECT DISTINCT ON (category, meas_obj, end_time) * FROM cell_counters WHERE category = 'LTE_Neighb_Cell_HO'),
e AS (
  SELECT regexp_extract(meas_obj, '(^|/)LNBTS-([^/,]+)', 2) AS s, regexp_extract(meas_obj, '(^|/)LNCEL-([^/,]+)', 2) AS c,
         TRY_CAST(regexp_extract(meas_obj, 'HANDOVER_ADJACENT_CELL=[^,]*ECI-([0-9]+)(,|$)', 1) AS BIGINT) AS n,
         CAST(CAST(end_time AS TIMESTAMP) - INTERVAL 1 HOUR AS DATE) AS day,
         TRY_CAST(counters['HoAttempts'] AS DOUBLE) AS tried, TRY_CAST(counters['HoSuccesses'] AS DOUBLE) AS made
  FROM r
),
p AS (
  SELECT s || '_' || c AS cell, (n // 256) || '_' || (n % 256) AS neighbour, day,
         sum(tried) FILTER (WHERE made IS NOT NULL) AS attempts, sum(made) FILTER (WHERE tried IS NOT NULL) AS successes
  FROM e WHERE s <> '' AND c <> '' AND n IS NOT NULL GROUP BY ALL
),
k AS (SELECT pmemsid, arg_min(coalesce(trim(cell_name), chr(0)), cell_id) AS name FROM radio_cells GROUP BY pmemsid)
SELECT cell, neighbour, day, nullif(a.name, chr(0)) AS cell_name, nullif(b.name, chr(0)) AS neighbour_name, attempts, successes,
       100 * successes / nullif(attempts, 0) AS success_pct,
       EXISTS (SELECT 1 FROM p q WHERE q.cell = p.neighbour AND q.neighbour = p.cell AND q.day = p.day) AS mutual
FROM p LEFT JOIN k a ON a.pmemsid = cell LEFT JOIN k b ON b.pmemsid = neighbour
