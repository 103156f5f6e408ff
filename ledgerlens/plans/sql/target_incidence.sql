SELECT reference_date, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE target = 1) AS BIGINT) AS events,
  CAST(COUNT(*) FILTER (WHERE target = 0) AS BIGINT) AS non_events,
  100.0 * COUNT(*) FILTER (WHERE target = 1) / COUNT(*) AS pct_events
FROM feature_panel
GROUP BY reference_date
