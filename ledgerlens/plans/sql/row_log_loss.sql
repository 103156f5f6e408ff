SELECT holder_id, reference_date,
  -(target * LN(p) + (1 - target) * LN(1 - p)) AS log_loss
FROM (
  SELECT holder_id, reference_date, CAST(target AS DOUBLE) AS target,
         CASE WHEN ext_score IS NULL THEN NULL ELSE LEAST(GREATEST(ext_score, 1e-15), 1 - 1e-15) END AS p
  FROM feature_panel
)
