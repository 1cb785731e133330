SELECT *, NULL::TIMESTAMPTZ AS scraped_at FROM clean ANTI JOIN clean_feed USING (listing_id)
UNION ALL BY NAME
SELECT * EXCLUDE (feed_id)
FROM clean_feed
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, feed_id DESC) = 1
