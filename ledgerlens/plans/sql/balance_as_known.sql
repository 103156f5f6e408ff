WITH months AS (SELECT DISTINCT LAST_DAY(CAST(loaded_at AS DATE)) AS known_on FROM balance_snapshots),
ordered AS (SELECT known_on, LAG(known_on) OVER (ORDER BY known_on) AS before FROM months),
counting AS (
  SELECT known_on, snapshot_date, prod_l2_code, balance, loaded_at > MIN(loaded_at) OVER (PARTITION BY known_on, holder_id, snapshot_date, prod_l3_code) AS corrected
  FROM balance_snapshots JOIN months ON CAST(loaded_at AS DATE) <= known_on
  QUALIFY ROW_NUMBER() OVER (PARTITION BY known_on, holder_id, snapshot_date, prod_l3_code ORDER BY loaded_at DESC) = 1
),
totals AS (
  SELECT snapshot_date, known_on, prod_l2_code, COUNT(*) AS positions, COUNT(*) FILTER (corrected) AS corrected, SUM(balance) AS total FROM counting GROUP BY ALL
)
SELECT t.*, t.total - p.total AS change
FROM totals t JOIN ordered o USING (known_on)
LEFT JOIN totals p ON p.known_on = o.before AND p.snapshot_date = t.snapshot_date AND p.prod_l2_code = t.prod_l2_code
