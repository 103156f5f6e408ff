WITH d AS (
  SELECT 'balance_snapshots' AS table_name, LAST_DAY(snapshot_date) AS month_end, holder_id, balance IS NULL AS empty, CAST(b AS VARCHAR) AS whole FROM balance_snapshots b
  UNION ALL SELECT 'flow_snapshots', LAST_DAY(snapshot_date), holder_id, ytd_flow IS NULL, CAST(f AS VARCHAR) FROM flow_snapshots f
  UNION ALL SELECT 'holder_history', LAST_DAY(reference_date), holder_id, open_date IS NULL, CAST(h AS VARCHAR) FROM holder_history h
  UNION ALL SELECT 'movements', LAST_DAY(CAST(booking_ts AS DATE)), holder_id, amount IS NULL, CAST(m AS VARCHAR) FROM movements m
),
expected AS (
  SELECT table_name, LAST_DAY(CAST(m AS DATE)) AS month_end
  FROM (SELECT UNNEST(['balance_snapshots', 'flow_snapshots', 'holder_history', 'movements']) AS table_name),
       (SELECT UNNEST(generate_series(DATE_TRUNC('month', MIN(month_end)), MAX(month_end), INTERVAL 1 MONTH)) AS m FROM d)
),
counts AS (
  SELECT table_name, month_end, COUNT(*) AS row_count, COUNT(*) - COUNT(DISTINCT whole) AS repeats, COUNT(*) FILTER (empty) AS null_values,
         COUNT(DISTINCT holder_id) AS holders,
         COUNT(DISTINCT holder_id) FILTER (holder_id NOT IN (SELECT holder_id FROM account_holders)) AS unknown_holders
  FROM d GROUP BY ALL
),
present AS (SELECT DISTINCT table_name, month_end, holder_id FROM d),
lost AS (
  SELECT table_name, LAST_DAY(month_end + 1) AS month_end, COUNT(*) AS lost_holders FROM present p
  WHERE NOT EXISTS (SELECT 1 FROM present n WHERE n.table_name = p.table_name AND n.holder_id = p.holder_id AND n.month_end = LAST_DAY(p.month_end + 1))
  GROUP BY ALL
)
SELECT table_name, month_end, COALESCE(row_count, 0) AS row_count, COALESCE(repeats, 0) AS repeats, COALESCE(null_values, 0) AS null_values,
       COALESCE(holders, 0) AS holders, COALESCE(unknown_holders, 0) AS unknown_holders, COALESCE(lost_holders, 0) AS lost_holders, row_count IS NULL AS missing
FROM expected LEFT JOIN counts USING (table_name, month_end) LEFT JOIN lost USING (table_name, month_end)
