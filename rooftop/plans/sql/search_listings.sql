SELECT v.view_id, l.* EXCLUDE (shown)
FROM views v
JOIN searchable l ON len(list_filter(v.words, lambda word: NOT contains(l.shown, word))) = 0
WHERE len(v.words) > 0
