SELECT * EXCLUDE (listing_id) FROM clean
