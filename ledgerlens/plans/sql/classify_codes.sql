WITH latest AS (
  SELECT * FROM balance_snapshots WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM balance_snapshots)
), c AS (
  SELECT holder_id, prod_l3_code, balance,
    CASE WHEN prod_l2_code IN ('10', '20', '25') THEN 'funding'
         WHEN prod_l2_code IN ('30', '31', '36', '37', '38') THEN 'lending' ELSE 'other' END AS category
  FROM latest
)
SELECT holder_id, prod_l3_code, category,
  CAST(CASE WHEN category = 'funding' THEN balance WHEN category = 'lending' THEN -balance END AS DECIMAL(16,2)) AS measure
FROM c
