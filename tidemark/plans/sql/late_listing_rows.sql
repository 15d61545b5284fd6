WITH nxt AS (
    SELECT extract_id - 1 AS extract_id, max(extract_ts) AS next_extract_ts
    FROM listing_extract GROUP BY extract_id
)
SELECT e.extract_id, e.list_id, e.loaded_at, n.next_extract_ts
FROM listing_extract e JOIN nxt n ON e.extract_id = n.extract_id
WHERE e.loaded_at > n.next_extract_ts
