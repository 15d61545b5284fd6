SELECT extract_id, id, count(*) AS n FROM status_extract
WHERE id IS NOT NULL GROUP BY extract_id, id HAVING count(*) > 1
