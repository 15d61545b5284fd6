-- America/Montreal offsets around the data: -4 h before 2022-11-06 06:00 UTC,
-- -5 h until 2023-03-12 07:00 UTC, -4 h after that.  NULL and the sentinel stay as they are.
WITH h AS (SELECT DISTINCT * FROM listing_history)
SELECT listing_key, list_id, seller_id, event_id, total_price, quantity, seat_area, notes, updated_at, t1_key, scd_id,
       scd_updated_at + CASE WHEN scd_updated_at < TIMESTAMP '2022-11-06 06:00:00' THEN INTERVAL '-4 hours'
                             WHEN scd_updated_at < TIMESTAMP '2023-03-12 07:00:00' THEN INTERVAL '-5 hours'
                             ELSE INTERVAL '-4 hours' END AS scd_updated_at,
       valid_from + CASE WHEN valid_from < TIMESTAMP '2022-11-06 06:00:00' THEN INTERVAL '-4 hours'
                         WHEN valid_from < TIMESTAMP '2023-03-12 07:00:00' THEN INTERVAL '-5 hours'
                         ELSE INTERVAL '-4 hours' END AS valid_from,
       CASE WHEN valid_to = TIMESTAMP '9999-12-31 23:59:59.999' THEN valid_to
            ELSE valid_to + CASE WHEN valid_to < TIMESTAMP '2022-11-06 06:00:00' THEN INTERVAL '-4 hours'
                                 WHEN valid_to < TIMESTAMP '2023-03-12 07:00:00' THEN INTERVAL '-5 hours'
                                 ELSE INTERVAL '-4 hours' END END AS valid_to
FROM h
