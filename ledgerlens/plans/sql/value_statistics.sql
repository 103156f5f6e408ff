WITH a AS (
  SELECT CAST(label - 1 AS INTEGER) AS y, CAST(duration_months AS DOUBLE) AS duration_months,
    CAST(instalment_rate AS DOUBLE) AS instalment_rate, CAST(existing_credits AS DOUBLE) AS existing_credits,
    CAST(dependents AS DOUBLE) AS dependents, CAST(age AS DOUBLE) AS age
  FROM applications
), l AS (
  SELECT * FROM a UNPIVOT INCLUDE NULLS (value FOR feature_name IN
    (duration_months, instalment_rate, existing_credits, dependents, age))
)
SELECT feature_name, value, CAST(COUNT(*) AS BIGINT) AS count, CAST(SUM(y) AS BIGINT) AS sum_y,
  COALESCE(stddev_samp(y), 0.0) AS std_y, CAST(MIN(y) AS INTEGER) AS min_y, CAST(MAX(y) AS INTEGER) AS max_y
FROM l GROUP BY feature_name, value
