WITH mv AS (SELECT DISTINCT * FROM movements)
SELECT movement_id, holder_id, booking_ts, amount,
  CAST(SUM(amount) OVER (PARTITION BY holder_id ORDER BY booking_ts
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS running_amount
FROM mv
