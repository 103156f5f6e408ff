WITH r AS (
  SELECT reference_date, holder_id, ext_score AS s, target AS y
  FROM feature_panel WHERE ext_score IS NOT NULL
), rk AS (
  SELECT *,
    rank() OVER (PARTITION BY reference_date ORDER BY s) AS rk_min,
    COUNT(*) OVER (PARTITION BY reference_date, s) AS ties,
    row_number() OVER (PARTITION BY reference_date ORDER BY s DESC, holder_id) AS pos,
    COUNT(*) OVER (PARTITION BY reference_date) AS n
  FROM r
), a AS (
  SELECT reference_date, COUNT(*) AS rows, SUM(y) AS events, AVG(y) AS mean_target, AVG(s) AS mean_score,
    SUM(CASE WHEN y = 1 THEN rk_min + (ties - 1) / 2.0 END) AS rank_sum,
    SUM(CASE WHEN pos <= CEIL(0.1 * n) THEN y ELSE 0 END) AS top_ev,
    CEIL(0.1 * COUNT(*)) AS k
  FROM rk GROUP BY reference_date
)
SELECT reference_date, CAST(rows AS BIGINT) AS rows, CAST(events AS BIGINT) AS events, mean_target, mean_score,
  CASE WHEN events < 2 OR rows - events = 0 THEN NULL
       ELSE (rank_sum - events * (events + 1) / 2.0) / (events * (rows - events)) END AS auc,
  CASE WHEN events = 0 THEN NULL ELSE top_ev / events END AS top_recall,
  top_ev / k AS top_precision
FROM a
