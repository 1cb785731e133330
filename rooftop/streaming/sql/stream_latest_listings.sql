SELECT
    * EXCLUDE (feed_id, scraped_at),
    first(scraped_at) OVER history AS first_seen,
    scraped_at AS last_seen,
    count(*) OVER history AS n_sightings,
    first(price) OVER history AS first_price,
    price - first(price) OVER history AS price_change
FROM clean_feed
WINDOW history AS (PARTITION BY listing_id ORDER BY scraped_at, feed_id)
QUALIFY lead(feed_id) OVER history IS NULL
