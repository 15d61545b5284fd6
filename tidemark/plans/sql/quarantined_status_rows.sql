WITH d AS (SELECT DISTINCT extract_id, id, status, updated_at FROM status_extract),
c AS (SELECT extract_id, id FROM d WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
SELECT extract_id, 'null_key' AS reason, id, status, updated_at FROM d WHERE id IS NULL
UNION ALL
SELECT d.extract_id, 'conflicting_rows' AS reason, d.id, d.status, d.updated_at FROM d JOIN c USING (extract_id, id)
