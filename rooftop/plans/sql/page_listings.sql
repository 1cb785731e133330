SELECT * EXCLUDE (listing_id) FROM clean ORDER BY price, clean LIMIT 10
