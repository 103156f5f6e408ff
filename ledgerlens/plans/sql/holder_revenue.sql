WITH now AS (SELECT MAX(snapshot_date) AS d FROM balance_snapshots),
events AS (
  SELECT holder_id, CAST(booking_ts AS DATE) AS day, -amount AS fee, CAST(0 AS DECIMAL(38, 10)) AS interest
  FROM (SELECT DISTINCT movement_id, holder_id, booking_ts, amount FROM movements WHERE category = 'FEE')
  UNION ALL
  SELECT s.holder_id, s.snapshot_date, 0, -s.balance * COALESCE(CAST(c.annual_rate_pct AS DECIMAL(12, 8)), 0)
  FROM (SELECT * FROM balance_snapshots QUALIFY ROW_NUMBER() OVER (PARTITION BY holder_id, snapshot_date, prod_l3_code ORDER BY loaded_at DESC) = 1) s
  JOIN loan_contracts c ON c.holder_id = s.holder_id AND c.contract_id = s.contract_id
  WHERE s.balance < 0
),
dated AS (SELECT events.*, YEAR(d) - YEAR(day) AS y, MONTH(day) = MONTH(d) AS m FROM events, now WHERE MONTH(day) <= MONTH(d) AND YEAR(d) - YEAR(day) IN (0, 1))
SELECT holder_id,
  COALESCE(SUM(fee) FILTER (y = 0 AND m), 0) AS fees_month, COALESCE(SUM(fee) FILTER (y = 0), 0) AS fees_ytd, COALESCE(SUM(fee) FILTER (y = 1), 0) AS fees_last_ytd,
  COALESCE(CAST(SUM(interest) FILTER (y = 0 AND m) AS DOUBLE) / 1200, 0) AS interest_month, COALESCE(CAST(SUM(interest) FILTER (y = 0) AS DOUBLE) / 1200, 0) AS interest_ytd,
  COALESCE(CAST(SUM(interest) FILTER (y = 1) AS DOUBLE) / 1200, 0) AS interest_last_ytd
FROM dated GROUP BY holder_id
