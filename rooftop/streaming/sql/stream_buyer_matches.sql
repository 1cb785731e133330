SELECT
    b.brief_id, l.feed_id, l.listing_id, l.scraped_at, l.price, l.bedrooms, l.ptype, l.deal, l.url
FROM buyer_briefs b
JOIN clean_feed l ON l.city = b.city AND l.bedrooms >= b.min_bedrooms
    AND l.price <= b.budget AND NOT isnan(b.budget)
