WITH d AS (
    SELECT DISTINCT extract_id, list_id, seller_id, event_id, total_price, quantity, seat_area, notes, updated_at
    FROM listing_extract
), k AS (
    SELECT extract_id, list_id, count(*) AS n FROM d WHERE list_id IS NOT NULL GROUP BY 1, 2
), c AS (
    SELECT d.* FROM d JOIN k USING (extract_id, list_id) WHERE k.n = 1
), q AS (
    SELECT extract_id, list_id FROM k WHERE n > 1
), ids AS (
    SELECT DISTINCT extract_id FROM listing_extract
), pairs AS (
    SELECT i.extract_id FROM ids i JOIN ids p ON p.extract_id = i.extract_id - 1
), cur AS (
    SELECT c.* FROM c JOIN pairs USING (extract_id)
), prev AS (
    SELECT c.extract_id + 1 AS extract_id, c.list_id, c.seller_id, c.event_id, c.total_price, c.quantity,
           c.seat_area, c.notes, c.updated_at
    FROM c JOIN pairs p ON p.extract_id = c.extract_id + 1
), fj AS (
    SELECT coalesce(cur.extract_id, prev.extract_id) AS extract_id,
           coalesce(cur.list_id, prev.list_id) AS list_id,
           cur.list_id IS NOT NULL AS in_cur, prev.list_id IS NOT NULL AS in_prev,
           list_filter([
               CASE WHEN prev.seller_id IS DISTINCT FROM cur.seller_id THEN 'seller_id' END,
               CASE WHEN prev.event_id IS DISTINCT FROM cur.event_id THEN 'event_id' END,
               CASE WHEN prev.total_price IS DISTINCT FROM cur.total_price THEN 'total_price' END,
               CASE WHEN prev.quantity IS DISTINCT FROM cur.quantity THEN 'quantity' END,
               CASE WHEN prev.seat_area IS DISTINCT FROM cur.seat_area THEN 'seat_area' END,
               CASE WHEN prev.notes IS DISTINCT FROM cur.notes THEN 'notes' END,
               CASE WHEN prev.updated_at IS DISTINCT FROM cur.updated_at THEN 'updated_at' END
           ], lambda x: x IS NOT NULL) AS diffs
    FROM cur FULL OUTER JOIN prev ON cur.extract_id = prev.extract_id AND cur.list_id = prev.list_id
)
SELECT extract_id, list_id,
       CASE WHEN in_cur AND NOT in_prev THEN 'added' WHEN in_prev AND NOT in_cur THEN 'removed' ELSE 'changed' END AS kind,
       CASE WHEN in_cur AND in_prev THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM fj
WHERE (NOT in_cur OR NOT in_prev OR len(diffs) > 0)
  AND NOT EXISTS (SELECT 1 FROM q WHERE q.extract_id = fj.extract_id AND q.list_id = fj.list_id)
  AND NOT EXISTS (SELECT 1 FROM q WHERE q.extract_id = fj.extract_id - 1 AND q.list_id = fj.list_id)
