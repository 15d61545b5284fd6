WITH h AS (SELECT DISTINCT * FROM listing_history),
c AS (
    SELECT list_id,
           count(*) FILTER (WHERE valid_to IS NULL) AS open_null,
           count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999') AS open_sentinel
    FROM h GROUP BY list_id
)
SELECT list_id, 'two_open' AS problem, open_null, open_sentinel FROM c WHERE open_null >= 2
UNION ALL
SELECT list_id, 'sentinel_open' AS problem, open_null, open_sentinel FROM c WHERE open_sentinel >= 1
