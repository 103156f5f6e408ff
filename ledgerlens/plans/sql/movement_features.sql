WITH mv AS (
  SELECT DISTINCT * FROM movements
), v AS (
  SELECT holder_id, category, amount, CAST(amount AS DOUBLE) AS v FROM mv WHERE amount IS NOT NULL
), cells AS (
  SELECT holder_id, category AS cat, 'in' AS sign, amount, v FROM v WHERE v > 0
  UNION ALL SELECT holder_id, category, 'out', amount, v FROM v WHERE v < 0
  UNION ALL SELECT holder_id, category, 'tot', amount, v FROM v WHERE v <> 0
  UNION ALL SELECT holder_id, 'all', 'in', amount, v FROM v WHERE v > 0
  UNION ALL SELECT holder_id, 'all', 'out', amount, v FROM v WHERE v < 0
  UNION ALL SELECT holder_id, 'all', 'tot', amount, v FROM v WHERE v <> 0
), st AS (
  SELECT holder_id, cat, sign, COUNT(v) AS n, SUM(amount) AS s, stddev_samp(ABS(v)) AS ss,
    stddev_pop(ABS(v)) AS sp, AVG(ABS(v)) AS ma, MAX(v) AS mx, MIN(v) AS mn
  FROM cells GROUP BY holder_id, cat, sign
), grid AS (
  SELECT h.holder_id, c.cat, g.sign
  FROM (SELECT DISTINCT holder_id FROM mv) h,
       (SELECT DISTINCT category AS cat FROM mv UNION SELECT 'all') c,
       (VALUES ('in'), ('out'), ('tot')) g(sign)
)
SELECT g.holder_id, g.cat AS category, g.sign,
  ROUND(CAST(ROUND(st.s, 2) AS DOUBLE), 4) AS round_sum,
  CAST(COALESCE(st.n, 0) AS BIGINT) AS count,
  SIGN(st.s) * FLOOR(ABS(st.s) * 10000 / st.n + 0.5) / 10000.0 AS mean,
  ROUND(st.ss, 4) AS abs_stddev,
  ROUND(st.sp * st.ma / (st.ma * st.ma + 0.1), 4) AS abs_cv,
  ROUND(st.mx, 4) AS max, ROUND(st.mn, 4) AS min
FROM grid g LEFT JOIN st ON g.holder_id = st.holder_id AND g.cat = st.cat AND g.sign = st.sign
