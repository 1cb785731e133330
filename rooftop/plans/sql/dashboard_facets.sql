SELECT column_name AS facet, label, n FROM codes WHERE column_name IN ('city', 'ptype')
