WITH a AS (SELECT *, CAST(submitted_at AS DATE) AS day FROM applications WHERE holder_id IS NOT NULL),
prev AS (
  SELECT a.application_id, COUNT(e.application_id) AS n, SUM(e.amount) / CAST(COUNT(e.amount) AS DOUBLE) AS mean, MAX(e.amount) AS largest
  FROM a LEFT JOIN a e ON e.holder_id = a.holder_id AND e.submitted_at < a.submitted_at GROUP BY ALL
),
mv AS (
  SELECT a.application_id, COUNT(DISTINCT m.movement_id) AS n,
         COALESCE(SUM(m.amount) FILTER (m.amount > 0), 0) AS paid_in, COALESCE(SUM(m.amount) FILTER (m.amount < 0), 0) AS paid_out
  FROM a LEFT JOIN (SELECT DISTINCT movement_id, holder_id, booking_ts, amount, loaded_at FROM movements) m
    ON m.holder_id = a.holder_id AND m.loaded_at <= a.submitted_at AND CAST(m.booking_ts AS DATE) BETWEEN a.day - 90 AND a.day - 1
  GROUP BY ALL
),
known AS (
  SELECT a.application_id, s.* FROM a JOIN balance_snapshots s ON s.holder_id = a.holder_id AND s.loaded_at <= a.submitted_at
  QUALIFY RANK() OVER (PARTITION BY application_id ORDER BY s.snapshot_date DESC) = 1
    AND ROW_NUMBER() OVER (PARTITION BY application_id, s.snapshot_date, s.prod_l3_code ORDER BY s.loaded_at DESC) = 1
),
bal AS (
  SELECT application_id, MAX(snapshot_date) AS balance_date, SUM(balance) FILTER (prod_l2_code IN ('10', '20', '25')) AS funding,
         SUM(balance) FILTER (prod_l2_code IN ('30', '31', '36', '37', '38')) AS lending
  FROM known GROUP BY ALL
)
SELECT applications.application_id, holder_id, prev.n AS prev_applications, prev.mean AS prev_amount_mean, prev.largest AS prev_amount_max,
       mv.n AS mov_cnt_90d, mv.paid_in AS in_sum_90d, mv.paid_out AS out_sum_90d, balance_date, funding, lending
FROM applications LEFT JOIN prev USING (application_id) LEFT JOIN mv USING (application_id) LEFT JOIN bal USING (application_id)
