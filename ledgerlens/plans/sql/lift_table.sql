WITH s AS (
  SELECT reference_date, target,
         percent_rank() OVER (PARTITION BY reference_date ORDER BY ext_score) AS pr
  FROM feature_panel
  WHERE ext_score IS NOT NULL
), b AS (
  SELECT reference_date, CAST(LEAST(FLOOR(pr * 100), 99) AS INTEGER) AS bucket, target
  FROM s
), g AS (
  SELECT reference_date, bucket, CAST(COUNT(*) AS BIGINT) AS n,
         CAST(SUM(target) AS BIGINT) AS true_positives
  FROM b GROUP BY reference_date, bucket
), c AS (
  SELECT *,
    CAST(SUM(n) OVER (PARTITION BY reference_date ORDER BY bucket DESC) AS BIGINT) AS n_cut,
    CAST(SUM(true_positives) OVER (PARTITION BY reference_date ORDER BY bucket DESC) AS BIGINT) AS cum_true_positives,
    CAST(SUM(n) OVER (PARTITION BY reference_date) AS BIGINT) AS period_rows,
    CAST(SUM(true_positives) OVER (PARTITION BY reference_date) AS BIGINT) AS period_events
  FROM g
), r AS (
  SELECT *,
    CASE WHEN period_events = 0 THEN NULL ELSE cum_true_positives::DOUBLE / period_events END AS recall,
    CASE WHEN n_cut = 0 THEN NULL ELSE cum_true_positives::DOUBLE / n_cut END AS precision,
    CASE WHEN period_rows = 0 THEN NULL ELSE period_events::DOUBLE / period_rows END AS baseline_incidence
  FROM c
)
SELECT reference_date, bucket, n, true_positives, n_cut, cum_true_positives, recall, precision,
  CASE WHEN precision + recall = 0 THEN NULL ELSE 2.0 * precision * recall / (precision + recall) END AS f1_score,
  baseline_incidence,
  CASE WHEN baseline_incidence = 0 THEN NULL ELSE precision / baseline_incidence END AS uplift,
  period_rows, period_events
FROM r
