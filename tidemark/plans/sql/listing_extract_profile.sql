WITH nxt AS (
    SELECT extract_id - 1 AS extract_id, max(extract_ts) AS next_extract_ts
    FROM listing_extract GROUP BY extract_id
), base AS (
    SELECT e.extract_id,
           count(*) AS row_count,
           count(DISTINCT e.list_id) AS distinct_keys,
           count(*) FILTER (WHERE e.list_id IS NULL) AS null_keys,
           count(*) FILTER (WHERE e.loaded_at > n.next_extract_ts) AS late_rows
    FROM listing_extract e LEFT JOIN nxt n ON e.extract_id = n.extract_id
    GROUP BY e.extract_id
), d AS (
    SELECT DISTINCT extract_id, list_id, seller_id, event_id, total_price, quantity, seat_area, notes, updated_at
    FROM listing_extract
), dc AS (
    SELECT extract_id, count(*) AS distinct_rows FROM d GROUP BY extract_id
), k AS (
    SELECT extract_id, list_id, count(*) AS versions FROM d WHERE list_id IS NOT NULL GROUP BY 1, 2
), kc AS (
    SELECT extract_id,
           count(*) FILTER (WHERE versions > 1) AS conflicting_keys,
           count(*) FILTER (WHERE versions = 1) AS clean_rows
    FROM k GROUP BY extract_id
)
SELECT b.extract_id, b.row_count, b.distinct_keys, b.null_keys,
       b.row_count - dc.distinct_rows AS repeated_rows,
       coalesce(kc.conflicting_keys, 0) AS conflicting_keys,
       b.late_rows,
       coalesce(kc.clean_rows, 0) AS clean_rows
FROM base b JOIN dc USING (extract_id) LEFT JOIN kc USING (extract_id)
