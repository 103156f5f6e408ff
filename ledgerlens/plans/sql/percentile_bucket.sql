SELECT holder_id, reference_date,
  CAST(LEAST(FLOOR(percent_rank() OVER (PARTITION BY reference_date ORDER BY ext_score) * 100), 99) AS INTEGER) AS bucket
FROM feature_panel
WHERE ext_score IS NOT NULL
