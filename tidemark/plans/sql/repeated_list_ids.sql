SELECT extract_id, list_id, count(*) AS n
FROM listing_extract
WHERE list_id IS NOT NULL
GROUP BY extract_id, list_id
HAVING count(*) > 1
