SELECT holder_id, reference_date,
  CAST(CEIL(percent_rank() OVER (ORDER BY ext_score) * 5) AS INTEGER) AS band
FROM feature_panel
WHERE ext_score IS NOT NULL
