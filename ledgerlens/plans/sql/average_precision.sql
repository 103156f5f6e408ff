WITH d AS (
  SELECT ext_score AS s, COUNT(*) AS n, SUM(target) AS ev
  FROM feature_panel WHERE ext_score IS NOT NULL GROUP BY ext_score
), c AS (
  SELECT s, SUM(n) OVER (ORDER BY s DESC) AS n_ge, SUM(ev) OVER (ORDER BY s DESC) AS ev_ge,
    SUM(ev) OVER () AS p
  FROM d
), pts AS (
  SELECT s, CASE WHEN p = 0 THEN NULL ELSE ev_ge / p END AS recall, ev_ge / n_ge AS precision FROM c
), seg AS (
  SELECT (recall - LAG(recall, 1, 0) OVER (ORDER BY s DESC)) * precision AS area FROM pts
)
SELECT SUM(area) AS average_precision FROM seg
