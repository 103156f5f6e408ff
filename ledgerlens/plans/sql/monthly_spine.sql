WITH h AS (
  SELECT holder_id,
    date_trunc('month', GREATEST(open_date, DATE '2023-01-01')) AS s,
    CASE WHEN close_date IS NULL THEN DATE '2025-01-01'
         ELSE LEAST(date_trunc('month', close_date), DATE '2025-01-01') END AS e
  FROM account_holders WHERE open_date IS NOT NULL
)
SELECT holder_id, CAST(m AS DATE) AS month_start
FROM h, LATERAL (SELECT UNNEST(generate_series(h.s, h.e - INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS m)
WHERE h.e > h.s
