WITH latest AS (
  SELECT * FROM balance_snapshots WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM balance_snapshots)
), rows AS (
  SELECT DISTINCT * FROM latest
  QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY holder_id, snapshot_date, prod_l3_code)
), owed AS (
  SELECT holder_id, contract_id, -SUM(balance) AS outstanding, MAX(snapshot_date) AS snapshot_date
  FROM rows WHERE contract_id IS NOT NULL AND balance < 0
  GROUP BY holder_id, contract_id
)
SELECT o.holder_id, o.contract_id, l.prod_l3_code, l.principal, l.annual_rate_pct, l.maturity_date,
  CAST(o.outstanding AS DECIMAL(26,2)) AS outstanding, o.snapshot_date
FROM owed o JOIN loan_contracts l ON o.holder_id = l.holder_id AND o.contract_id = l.contract_id
