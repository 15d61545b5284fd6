WITH d AS (SELECT DISTINCT extract_id, id, status, updated_at FROM status_extract),
k AS (SELECT extract_id, id FROM d WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (extract_id, id))
SELECT cur.extract_id, cur.id, prev.status AS old_status, cur.status AS new_status,
       prev.updated_at AS old_updated_at, cur.updated_at AS new_updated_at
FROM c cur JOIN c prev ON prev.id = cur.id AND prev.extract_id = cur.extract_id - 1
WHERE prev.status IS DISTINCT FROM cur.status
  AND (prev.updated_at IS NULL OR cur.updated_at IS NULL OR cur.updated_at <= prev.updated_at)
