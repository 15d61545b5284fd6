WITH d AS (
    SELECT DISTINCT extract_id, list_id, seller_id, event_id, total_price, quantity, seat_area, notes, updated_at
    FROM listing_extract
), k AS (
    SELECT extract_id, list_id FROM d WHERE list_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) = 1
), c AS (
    SELECT d.* FROM d JOIN k USING (extract_id, list_id)
)
SELECT cur.extract_id, cur.list_id, prev.total_price AS old_price, cur.total_price AS new_price
FROM c cur JOIN c prev ON prev.list_id = cur.list_id AND prev.extract_id = cur.extract_id - 1
WHERE prev.total_price IS DISTINCT FROM cur.total_price
