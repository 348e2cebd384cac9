-- Element counters per day with each counter's time aggregation.
WITH a AS ({aggregate_entity}),
k AS (SELECT vendor, category_name AS category, raw_file_counter_id AS counter, coalesce(upper(time_aggregation), 'AVG') AS tk FROM counter_catalog WHERE attribute = 0),
j AS (SELECT a.*, k.tk, date_trunc('day', a.slot_start) AS bucket_start FROM a JOIN k USING (vendor, category, counter))
SELECT 'DAY' AS grain, bucket_start, ne_id, counter,
       CASE tk WHEN 'SUM' THEN sum(value) WHEN 'MIN' THEN min(value) WHEN 'MAX' THEN max(value) WHEN 'COUNT' THEN count(value)
               WHEN 'AVG' THEN avg(value) WHEN 'EXCLUDE_ZERO_AVG' THEN avg(value) FILTER (WHERE value <> 0) END AS value,
       count(*) AS slots
FROM j GROUP BY bucket_start, ne_id, counter, tk
