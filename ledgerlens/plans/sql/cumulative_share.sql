WITH mv AS (SELECT DISTINCT * FROM movements WHERE amount < 0), s AS (
  SELECT movement_id, holder_id, booking_ts,
    CAST(SUM(-amount) OVER (PARTITION BY holder_id) AS DOUBLE) AS total_out,
    CAST(SUM(-amount) OVER (PARTITION BY holder_id ORDER BY booking_ts
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cum_out
  FROM mv
)
SELECT movement_id, holder_id, booking_ts, total_out, cum_out, cum_out / total_out AS cum_share FROM s
