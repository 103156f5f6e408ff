WITH e AS (
  SELECT ext_score - target AS e FROM feature_panel WHERE ext_score IS NOT NULL
)
SELECT MEDIAN(ABS(e)) AS medae, AVG(ABS(e)) AS mae, AVG(e * e) AS mse, SQRT(AVG(e * e)) AS rmse,
       CAST(COUNT(*) AS BIGINT) AS n
FROM e
