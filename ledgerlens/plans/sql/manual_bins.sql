WITH a AS (SELECT CAST(amount AS DOUBLE) AS x, label - 1 AS y FROM applications)
SELECT CAST(CASE WHEN x IS NULL THEN 0
            ELSE 1 + (x > 1000)::INT + (x > 2500)::INT + (x > 5000)::INT + (x > 10000)::INT END AS INTEGER) AS bin,
  CAST(COUNT(*) AS BIGINT) AS freq, CAST(SUM(y) AS BIGINT) AS bads, MIN(x) AS min_x, MAX(x) AS max_x
FROM a GROUP BY 1
