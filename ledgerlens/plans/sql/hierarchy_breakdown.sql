WITH latest AS (
  SELECT * FROM balance_snapshots WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM balance_snapshots)
), rows AS (
  SELECT DISTINCT * FROM latest
  QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY holder_id, snapshot_date, prod_l3_code)
)
SELECT holder_id,
  CAST(SUM(CASE WHEN prod_l2_code = '10' THEN balance ELSE 0 END) AS DECIMAL(26,2)) AS node_10_cur,
  CAST(SUM(CASE WHEN prod_l2_code = '20' THEN balance ELSE 0 END) AS DECIMAL(26,2)) AS node_20_cur,
  CAST(SUM(CASE WHEN prod_l2_code = '25' THEN balance ELSE 0 END) AS DECIMAL(26,2)) AS node_25_cur,
  CAST(SUM(CASE WHEN prod_l3_code = '100' THEN balance ELSE 0 END) AS DECIMAL(26,2)) AS node_100_cur,
  CAST(SUM(CASE WHEN prod_l3_code = '102' THEN balance ELSE 0 END) AS DECIMAL(26,2)) AS node_102_cur,
  CAST(SUM(CASE WHEN prod_l3_code = '260' THEN balance ELSE 0 END) AS DECIMAL(26,2)) AS node_260_cur,
  CAST(SUM(CASE WHEN prod_l3_code = '270' THEN balance ELSE 0 END) AS DECIMAL(26,2)) AS node_270_cur,
  CAST(SUM(CASE WHEN prod_l2_code IN ('10', '20', '25') THEN balance ELSE 0 END) AS DECIMAL(26,2)) AS funding_total_cur,
  CAST(SUM(CASE WHEN prod_l2_code = '10' THEN balance_prev_year_end ELSE 0 END) AS DECIMAL(26,2)) AS node_10_ly,
  CAST(SUM(CASE WHEN prod_l2_code = '20' THEN balance_prev_year_end ELSE 0 END) AS DECIMAL(26,2)) AS node_20_ly,
  CAST(SUM(CASE WHEN prod_l2_code = '25' THEN balance_prev_year_end ELSE 0 END) AS DECIMAL(26,2)) AS node_25_ly,
  CAST(SUM(CASE WHEN prod_l3_code = '100' THEN balance_prev_year_end ELSE 0 END) AS DECIMAL(26,2)) AS node_100_ly,
  CAST(SUM(CASE WHEN prod_l3_code = '102' THEN balance_prev_year_end ELSE 0 END) AS DECIMAL(26,2)) AS node_102_ly,
  CAST(SUM(CASE WHEN prod_l3_code = '260' THEN balance_prev_year_end ELSE 0 END) AS DECIMAL(26,2)) AS node_260_ly,
  CAST(SUM(CASE WHEN prod_l3_code = '270' THEN balance_prev_year_end ELSE 0 END) AS DECIMAL(26,2)) AS node_270_ly,
  CAST(SUM(CASE WHEN prod_l2_code IN ('10', '20', '25') THEN balance_prev_year_end ELSE 0 END) AS DECIMAL(26,2)) AS funding_total_ly
FROM rows GROUP BY holder_id
