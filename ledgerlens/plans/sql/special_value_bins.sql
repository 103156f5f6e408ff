WITH k AS (
  SELECT 'loan_exposure' AS feature_name,
    CASE WHEN loan_exposure IS NULL OR CAST(CAST(loan_exposure AS DOUBLE) AS VARCHAR) = 'nan' THEN 'missing'
         WHEN loan_exposure = 0 THEN 'excluded' ELSE 'clean' END AS bin_kind, target
  FROM feature_panel
  UNION ALL
  SELECT 'days_since_last_login',
    CASE WHEN days_since_last_login IS NULL THEN 'missing' ELSE 'clean' END, target
  FROM feature_panel
)
SELECT feature_name, bin_kind, CAST(COUNT(*) AS BIGINT) AS count,
  CAST(COUNT(*) FILTER (WHERE target = 1) AS BIGINT) AS events,
  COUNT(*) FILTER (WHERE target = 1) / COUNT(*) AS rate
FROM k GROUP BY feature_name, bin_kind
