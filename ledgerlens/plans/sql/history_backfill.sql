WITH rows AS (
  SELECT DISTINCT * FROM holder_history
), a AS (
  SELECT DISTINCT reference_date AS d FROM rows
), span AS (
  SELECT MIN(d) AS lo, MAX(d) AS hi FROM a
), months AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS m
  FROM span, LATERAL (SELECT UNNEST(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS m)
), missing AS (
  SELECT m, (SELECT MIN(d) FROM a WHERE a.d > months.m) AS nxt
  FROM months WHERE m NOT IN (SELECT d FROM a) AND m > (SELECT lo FROM span) AND m < (SELECT hi FROM span)
), built AS (
  SELECT r.holder_id, x.m AS reference_date,
    CASE WHEN r.status_code = '2' AND r.last_deal_close_date > x.m THEN '1' ELSE r.status_code END AS status_code,
    r.open_date, r.last_deal_close_date
  FROM rows r JOIN missing x ON r.reference_date = x.nxt
  WHERE r.status_code IN ('1', '2') AND r.open_date <= x.m
)
SELECT * FROM rows UNION ALL SELECT * FROM built
