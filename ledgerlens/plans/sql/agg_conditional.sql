WITH mv AS (SELECT DISTINCT * FROM movements)
SELECT holder_id,
  AVG(CASE WHEN category = 'POS_PAYMENT' THEN CAST(amount AS DOUBLE) ELSE 0.0 END) AS pos_avg,
  CAST(COUNT(CASE WHEN category = 'SALARY' THEN amount END) AS BIGINT) AS salary_count,
  SUM(CASE WHEN category = 'SALARY' THEN CAST(amount AS DOUBLE) END) AS salary_sum
FROM mv GROUP BY holder_id
