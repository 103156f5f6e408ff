WITH a AS (
  SELECT CAST(amount AS DOUBLE) AS y, CAST(duration_months AS DOUBLE) AS duration_months,
    CAST(instalment_rate AS DOUBLE) AS instalment_rate, CAST(age AS DOUBLE) AS age,
    CAST(existing_credits AS DOUBLE) AS existing_credits, CAST(dependents AS DOUBLE) AS dependents
  FROM applications
), c AS (
  SELECT 'duration_months' AS feature_name, COUNT(*) FILTER (WHERE duration_months IS NOT NULL AND y IS NOT NULL) AS n, corr(y, duration_months) AS r FROM a
  UNION ALL SELECT 'instalment_rate', COUNT(*) FILTER (WHERE instalment_rate IS NOT NULL AND y IS NOT NULL), corr(y, instalment_rate) FROM a
  UNION ALL SELECT 'age', COUNT(*) FILTER (WHERE age IS NOT NULL AND y IS NOT NULL), corr(y, age) FROM a
  UNION ALL SELECT 'existing_credits', COUNT(*) FILTER (WHERE existing_credits IS NOT NULL AND y IS NOT NULL), corr(y, existing_credits) FROM a
  UNION ALL SELECT 'dependents', COUNT(*) FILTER (WHERE dependents IS NOT NULL AND y IS NOT NULL), corr(y, dependents) FROM a
), r AS (
  SELECT feature_name, CAST(n AS BIGINT) AS n,
    CASE WHEN n < 2 OR r IS NULL OR isnan(r) THEN 0.0 ELSE r END AS r FROM c
)
SELECT feature_name, n, r, CASE WHEN n <= 2 OR r * r = 1 THEN 0.0 ELSE r * r / (1 - r * r) * (n - 2) END AS f FROM r
