WITH d AS (SELECT DISTINCT extract_id, id, status, updated_at FROM status_extract),
k AS (SELECT extract_id, id FROM d WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) = 1)
SELECT d.* FROM d JOIN k USING (extract_id, id)
