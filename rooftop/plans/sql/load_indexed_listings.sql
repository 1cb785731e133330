SELECT l.*, c.code AS city_idx, s.code AS district_idx, d.code AS deal_idx, t.code AS ptype_idx
FROM clean l
JOIN codes c ON c.column_name = 'city' AND c.label = l.city
JOIN codes s ON s.column_name = 'district' AND s.label = l.district
JOIN codes d ON d.column_name = 'deal' AND d.label = l.deal
JOIN codes t ON t.column_name = 'ptype' AND t.label = l.ptype
