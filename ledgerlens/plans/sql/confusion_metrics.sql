WITH c AS (
  SELECT
    CAST(COUNT(*) FILTER (WHERE target = 1 AND ext_score >= 0.5) AS BIGINT) AS tp,
    CAST(COUNT(*) FILTER (WHERE target = 0 AND ext_score >= 0.5) AS BIGINT) AS fp,
    CAST(COUNT(*) FILTER (WHERE target = 0 AND ext_score < 0.5) AS BIGINT) AS tn,
    CAST(COUNT(*) FILTER (WHERE target = 1 AND ext_score < 0.5) AS BIGINT) AS fn
  FROM feature_panel WHERE ext_score IS NOT NULL
), m AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT tp, fp, tn, fn, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2.0 * precision * recall / (precision + recall) END AS f1
FROM m
