SELECT * FROM (
    SELECT extract_id, 'list_id' AS column_name, count(*) FILTER (WHERE list_id IS NULL) AS violations
    FROM listing_extract GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM listing_extract GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM listing_extract GROUP BY extract_id
    UNION ALL
    SELECT extract_id, 'total_price', count(*) FILTER (WHERE total_price IS NULL) FROM listing_extract GROUP BY extract_id
) WHERE violations > 0
