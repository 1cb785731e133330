SELECT
    listing_id, title, raw.price, city, district, posted, raw.bedrooms, raw.bathrooms, raw.area,
    url, deal, raw.ptype,
    concat_ws(
        ',', if(title IS NULL, 'title', NULL), if(raw.price IS NULL, 'price', NULL),
        if(city IS NULL, 'city', NULL), if(district IS NULL, 'district', NULL),
        if(posted IS NULL, 'posted', NULL), if(raw.bedrooms IS NULL, 'bedrooms', NULL),
        if(raw.bathrooms IS NULL, 'bathrooms', NULL), if(raw.area IS NULL, 'area', NULL),
        if(url IS NULL, 'url', NULL), if(deal IS NULL, 'deal', NULL),
        if(raw.ptype IS NULL, 'ptype', NULL)
    ) AS null_columns,
    concat_ws(
        ',', if(typed.price IS NULL AND raw.price IS NOT NULL, 'price', NULL),
        if(typed.bedrooms IS NULL AND raw.bedrooms IS NOT NULL, 'bedrooms', NULL),
        if(typed.bathrooms IS NULL AND raw.bathrooms IS NOT NULL, 'bathrooms', NULL),
        if(typed.area IS NULL AND raw.area IS NOT NULL, 'area', NULL)
    ) AS unreadable_columns
FROM typed
WHERE NOT is_clean
