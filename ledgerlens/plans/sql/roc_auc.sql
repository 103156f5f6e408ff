WITH d AS (
  SELECT ext_score AS s, COUNT(*) AS n, SUM(target) AS ev
  FROM feature_panel WHERE ext_score IS NOT NULL GROUP BY ext_score
), c AS (
  SELECT s, n, ev,
    SUM(n) OVER (ORDER BY s DESC) AS n_ge, SUM(ev) OVER (ORDER BY s DESC) AS ev_ge,
    SUM(ev) OVER () AS p, SUM(n) OVER () - SUM(ev) OVER () AS q
  FROM d
), pts AS (
  SELECT s AS threshold,
    CASE WHEN p = 0 THEN NULL ELSE ev_ge / p END AS tpr,
    CASE WHEN q = 0 THEN NULL ELSE (n_ge - ev_ge) / q END AS fpr
  FROM c
), seg AS (
  SELECT *, (fpr - LAG(fpr, 1, 0) OVER (ORDER BY threshold DESC))
            * (tpr + LAG(tpr, 1, 0) OVER (ORDER BY threshold DESC)) / 2 AS area
  FROM pts
)
SELECT threshold, tpr, fpr, SUM(area) OVER () AS auc FROM seg
