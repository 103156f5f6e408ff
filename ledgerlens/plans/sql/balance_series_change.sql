WITH r AS (
  SELECT DISTINCT holder_id, snapshot_date, balance, loaded_at FROM balance_snapshots
  WHERE prod_l3_code = '100'
  QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY holder_id, snapshot_date)
), s AS (
  SELECT holder_id, LIST(CAST(balance AS DOUBLE) ORDER BY snapshot_date) AS balances FROM r GROUP BY holder_id
)
SELECT holder_id, CAST(len(balances) AS INTEGER) AS n_months, balances,
  CASE WHEN len(balances) < 2 THEN CAST([] AS DOUBLE[]) ELSE
    list_transform(range(1, len(balances)), lambda i:
      CASE WHEN balances[i] IS NULL OR balances[i + 1] IS NULL THEN NULL
           WHEN balances[i] = 0 THEN 0.0
           ELSE 100.0 * (balances[i + 1] - balances[i]) / balances[i] END) END AS changes
FROM s
