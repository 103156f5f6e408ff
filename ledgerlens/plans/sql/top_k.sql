SELECT CAST(row_number() OVER (ORDER BY ext_score DESC, holder_id) AS INTEGER) AS rank_no, holder_id, ext_score
FROM feature_panel
WHERE reference_date = DATE '2024-12-31' AND ext_score IS NOT NULL
ORDER BY ext_score DESC, holder_id
LIMIT 20
