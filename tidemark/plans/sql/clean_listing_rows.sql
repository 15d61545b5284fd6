WITH d AS (
    SELECT DISTINCT extract_id, list_id, seller_id, event_id, total_price, quantity, seat_area, notes, updated_at
    FROM listing_extract
), k AS (
    SELECT extract_id, list_id FROM d WHERE list_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) = 1
)
SELECT d.* FROM d JOIN k USING (extract_id, list_id)
