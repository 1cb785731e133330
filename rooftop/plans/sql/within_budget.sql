SELECT b.brief_id, l.*
FROM buyer_briefs b
JOIN clean l ON l.city = b.city AND l.bedrooms >= b.min_bedrooms
    AND l.price <= b.budget AND NOT isnan(b.budget)
