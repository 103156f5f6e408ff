WITH c AS (
  SELECT
    COUNT(*) FILTER (WHERE target = 1 AND ext_score >= 0.5) AS tp,
    COUNT(*) FILTER (WHERE target = 0 AND ext_score >= 0.5) AS fp,
    COUNT(*) FILTER (WHERE target = 0 AND ext_score < 0.5) AS tn,
    COUNT(*) FILTER (WHERE target = 1 AND ext_score < 0.5) AS fn
  FROM feature_panel WHERE ext_score IS NOT NULL
), m AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
    tp + fn AS s1, tn + fp AS s0, tp + fp + tn + fn AS n
  FROM c
), f AS (
  SELECT *,
    CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2.0 * p1 * r1 / (p1 + r1) END AS f1_1,
    CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2.0 * p0 * r0 / (p0 + r0) END AS f1_0,
    CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS acc
  FROM m
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted',
  CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f1_0 * s0 + f1_1 * s1) / n END, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM f
