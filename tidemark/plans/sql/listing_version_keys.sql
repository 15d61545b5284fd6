-- America/Montreal offsets around the data: -4 h before 2022-11-06 06:00 UTC,
-- -5 h until 2023-03-12 07:00 UTC, -4 h after that.
WITH d AS (
    SELECT DISTINCT extract_id, list_id, seller_id, event_id, total_price, quantity, seat_area, notes, updated_at
    FROM listing_extract
), k AS (
    SELECT extract_id, list_id FROM d WHERE list_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) = 1
), clocks AS (
    SELECT extract_id, max(started_at) AS run_ts FROM run_log
    WHERE job = 'listing_history' AND outcome = 'succeeded' GROUP BY extract_id
)
SELECT d.extract_id, d.list_id,
       CAST(d.list_id AS VARCHAR) || '-' || strftime(
           c.run_ts + CASE WHEN c.run_ts < TIMESTAMP '2022-11-06 06:00:00' THEN INTERVAL '-4 hours'
                           WHEN c.run_ts < TIMESTAMP '2023-03-12 07:00:00' THEN INTERVAL '-5 hours'
                           ELSE INTERVAL '-4 hours' END,
           '%Y%m%d%H%M%S') AS listing_key
FROM d JOIN k USING (extract_id, list_id) JOIN clocks c USING (extract_id)
