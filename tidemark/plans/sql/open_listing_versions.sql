SELECT DISTINCT * FROM listing_history WHERE valid_to IS NULL
