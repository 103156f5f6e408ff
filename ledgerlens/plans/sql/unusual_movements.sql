WITH mv AS (
  SELECT DISTINCT movement_id, holder_id, booking_ts, category, amount, CAST(booking_ts AS DATE) AS day FROM movements WHERE amount <> 0
),
judged AS (
  SELECT m.movement_id, m.holder_id, m.booking_ts, m.category, m.amount, COUNT(*) AS before_cnt, SUM(ABS(e.amount)) AS before_sum
  FROM mv m JOIN mv e ON e.holder_id = m.holder_id AND (e.amount > 0) = (m.amount > 0) AND e.day BETWEEN m.day - 90 AND m.day - 1
  GROUP BY ALL
)
SELECT movement_id, holder_id, booking_ts, category, amount, before_cnt, CAST(before_sum AS DOUBLE) / before_cnt AS before_mean,
       CAST(ABS(amount) AS DOUBLE) / (CAST(before_sum AS DOUBLE) / before_cnt) AS times
FROM judged WHERE before_cnt >= 5 AND ABS(amount) * before_cnt >= 10 * before_sum
