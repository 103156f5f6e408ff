WITH a AS (
  SELECT CAST(duration_months AS DOUBLE) AS duration_months, CAST(amount AS DOUBLE) AS amount,
    CAST(instalment_rate AS DOUBLE) AS instalment_rate, CAST(age AS DOUBLE) AS age,
    CAST(existing_credits AS DOUBLE) AS existing_credits, CAST(dependents AS DOUBLE) AS dependents
  FROM applications
), l AS (
  SELECT feature_name, x FROM a UNPIVOT (x FOR feature_name IN
    (duration_months, amount, instalment_rate, age, existing_credits, dependents))
), s AS (
  SELECT feature_name, x, row_number() OVER (PARTITION BY feature_name ORDER BY x) - 1 AS idx,
         COUNT(*) OVER (PARTITION BY feature_name) AS n
  FROM l
)
SELECT feature_name, list_sort(list_distinct(LIST(x))) AS cuts
FROM s, range(1, 10) AS r(i)
WHERE s.idx = (r.i * (s.n - 1)) // 10
GROUP BY feature_name
