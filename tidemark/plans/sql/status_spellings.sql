SELECT status,
       CASE WHEN lower(trim(status, E' \t\n\r')) IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled', 'returned')
            THEN lower(trim(status, E' \t\n\r')) END AS canonical,
       count(*) AS row_count
FROM status_extract
WHERE status IS NOT NULL
  AND status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled', 'returned')
GROUP BY status
