SELECT
  CAST((SELECT COUNT(*) FROM feature_panel WHERE reference_date < DATE '2024-12-31') AS BIGINT) AS train_rows,
  CAST((SELECT COUNT(*) FROM feature_panel WHERE reference_date = DATE '2024-12-31') AS BIGINT) AS test_rows,
  CAST((SELECT COUNT(*) FROM (
     SELECT DISTINCT holder_id FROM feature_panel WHERE reference_date < DATE '2024-12-31'
     INTERSECT
     SELECT DISTINCT holder_id FROM feature_panel WHERE reference_date = DATE '2024-12-31')) AS BIGINT) AS overlap_holders
