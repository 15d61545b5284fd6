WITH d AS (
    SELECT DISTINCT extract_id, list_id, seller_id, event_id, total_price, quantity, seat_area, notes, updated_at
    FROM listing_extract
), c AS (
    SELECT extract_id, list_id FROM d WHERE list_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT extract_id, 'null_key' AS reason, list_id, seller_id, event_id, total_price, quantity, seat_area, notes, updated_at
FROM d WHERE list_id IS NULL
UNION ALL
SELECT d.extract_id, 'conflicting_rows' AS reason, d.list_id, d.seller_id, d.event_id, d.total_price, d.quantity,
       d.seat_area, d.notes, d.updated_at
FROM d JOIN c USING (extract_id, list_id)
