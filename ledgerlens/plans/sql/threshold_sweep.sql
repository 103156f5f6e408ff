WITH r AS (
  SELECT ext_score AS s, target AS y FROM feature_panel WHERE ext_score IS NOT NULL
), m AS (
  SELECT MIN(s) AS lo, MAX(s) AS hi, COUNT(*) AS n FROM r
), g AS (
  SELECT CAST(i AS INTEGER) AS i, lo + CAST(i AS DOUBLE) * (hi - lo) / 99.0 AS t, n
  FROM m, range(0, 100) AS grid(i)
), e AS (
  SELECT g.i, g.t, g.n,
    COUNT(*) FILTER (WHERE CAST(r.s >= g.t AS INTEGER) <> r.y) AS errors
  FROM g, r GROUP BY g.i, g.t, g.n
)
SELECT i, t AS threshold, CAST(errors AS BIGINT) AS errors, errors / n AS error_rate,
       row_number() OVER (ORDER BY errors, i) = 1 AS is_best
FROM e
