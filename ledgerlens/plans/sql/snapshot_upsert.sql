SELECT DISTINCT holder_id, snapshot_date, prod_l2_code, prod_l3_code, contract_id, balance, balance_prev_year_end, loaded_at
FROM (
  SELECT *, MAX(loaded_at) OVER (PARTITION BY holder_id, snapshot_date, prod_l3_code) AS last_load
  FROM balance_snapshots
)
WHERE loaded_at = last_load
