WITH h AS (SELECT DISTINCT * FROM listing_history),
e AS (
    SELECT scd_id, listing_key, t1_key,
           CAST(list_id AS VARCHAR) || '-' || strftime(
               valid_from + CASE WHEN valid_from < TIMESTAMP '2022-11-06 06:00:00' THEN INTERVAL '-4 hours'
                                 WHEN valid_from < TIMESTAMP '2023-03-12 07:00:00' THEN INTERVAL '-5 hours'
                                 ELSE INTERVAL '-4 hours' END, '%Y%m%d%H%M%S') AS exp_listing_key,
           md5(CASE WHEN total_price IS NULL THEN '~'
                    ELSE length(CAST(total_price AS VARCHAR)) || ':' || CAST(total_price AS VARCHAR) END) AS exp_t1_key,
           md5(CASE WHEN list_id IS NULL THEN '~'
                    ELSE length(CAST(list_id AS VARCHAR)) || ':' || CAST(list_id AS VARCHAR) END
               || '|' || CASE WHEN valid_from IS NULL THEN '~'
                    ELSE '26:' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') END) AS exp_scd_id
    FROM h
)
SELECT DISTINCT * FROM (
    SELECT scd_id, 'listing_key' AS column_name, listing_key AS stored, exp_listing_key AS expected
    FROM e WHERE listing_key IS DISTINCT FROM exp_listing_key
    UNION ALL
    SELECT scd_id, 't1_key', t1_key, exp_t1_key FROM e WHERE t1_key IS DISTINCT FROM exp_t1_key
    UNION ALL
    SELECT scd_id, 'scd_id', scd_id, exp_scd_id FROM e WHERE scd_id IS DISTINCT FROM exp_scd_id
)
