-- First-stage aggregate per element, slot and counter with sum and count state.
WITH e AS ({enrich_counters}),
k AS (
  SELECT vendor, category_name AS category, raw_file_counter_id AS counter, coalesce(upper(node_aggregation), 'AVG') AS kind
  FROM counter_catalog WHERE attribute = 0
),
j AS (SELECT e.*, k.kind FROM e JOIN k USING (vendor, category, counter)),
a AS (
  SELECT ne_id, slot_start, counter, vendor, category, kind, parent_ne_id, band, ne_status, l1_name, l2_name, l3_name, l4_name,
         sum(value) AS t, min(value) AS lo, max(value) AS hi, count(value) AS n,
         sum(value) FILTER (WHERE value <> 0) AS t_nz, count(value) FILTER (WHERE value <> 0) AS n_nz
  FROM j GROUP BY ALL
)
SELECT ne_id, slot_start, counter, vendor, category, kind,
       CASE kind WHEN 'SUM' THEN t WHEN 'MIN' THEN lo WHEN 'MAX' THEN hi WHEN 'COUNT' THEN n
                 WHEN 'AVG' THEN t / nullif(n, 0) WHEN 'EXCLUDE_ZERO_AVG' THEN t_nz / nullif(n_nz, 0) END AS value,
       CASE WHEN kind = 'EXCLUDE_ZERO_AVG' THEN t_nz ELSE t END AS s,
       CASE WHEN kind = 'EXCLUDE_ZERO_AVG' THEN n_nz ELSE n END AS c,
       parent_ne_id, band, ne_status, l1_name, l2_name, l3_name, l4_name
FROM a
