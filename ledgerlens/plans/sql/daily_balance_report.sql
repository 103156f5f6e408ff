WITH stock AS (
    SELECT holder_id, snapshot_date, CAST(nullif(arg_max(coalesce(CAST(balance AS VARCHAR), ''), loaded_at), '') AS DECIMAL(16, 2)) AS balance
    FROM balance_snapshots WHERE prod_l3_code = '100' GROUP BY ALL
), opened AS (
    SELECT holder_id, CAST(snapshot_date + INTERVAL 1 DAY AS DATE) AS month_start, balance AS opening
    FROM stock
    WHERE balance IS NOT NULL AND snapshot_date = last_day(snapshot_date)
      AND snapshot_date < (SELECT date_trunc('month', max(snapshot_date)) FROM stock)
), mv AS (
    SELECT holder_id, CAST(booking_ts AS DATE) AS day, sum(coalesce(amount, 0)) AS amount
    FROM (SELECT DISTINCT ON (movement_id) * FROM movements) GROUP BY ALL
), days AS (
    SELECT holder_id, month_start, opening, CAST(unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY)) AS DATE) AS day FROM opened
), balances AS (
    SELECT d.*, opening + sum(coalesce(amount, 0)) OVER (PARTITION BY d.holder_id, month_start ORDER BY d.day) AS balance
    FROM days d LEFT JOIN mv ON mv.holder_id = d.holder_id AND mv.day = d.day
), months AS (
    SELECT holder_id, month_start, opening, CAST(sum(balance) AS DOUBLE) / count(*) AS avg_balance, min(balance) AS min_balance,
           count(*) FILTER (balance < 0) AS days_overdrawn, arg_max(balance, day) AS closing
    FROM balances GROUP BY ALL
)
SELECT m.*, s.balance - closing AS unexplained
FROM months m LEFT JOIN stock s ON s.holder_id = m.holder_id AND s.snapshot_date = last_day(month_start)
