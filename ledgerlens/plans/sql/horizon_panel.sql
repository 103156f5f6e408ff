WITH mv AS (
    SELECT DISTINCT ON (movement_id) movement_id, holder_id, CAST(booking_ts AS DATE) AS day, amount, category, channel
    FROM movements
), stock AS (
    SELECT holder_id, snapshot_date, prod_l3_code, arg_max(coalesce(CAST(balance AS VARCHAR), ''), loaded_at) AS balance
    FROM balance_snapshots WHERE prod_l2_code IN ('10', '20', '25') GROUP BY ALL
), funding AS (
    SELECT holder_id, snapshot_date, sum(CAST(nullif(balance, '') AS DECIMAL(16, 2))) AS balance FROM stock GROUP BY ALL
), w AS (
    SELECT holder_id, reference_date, target, date_trunc('month', reference_date) AS m FROM feature_panel
), sums AS (
    SELECT w.holder_id, w.reference_date,
           sum(amount) FILTER (amount > 0 AND day >= m) AS in_1, sum(amount) FILTER (amount < 0 AND day >= m) AS out_1, count(*) FILTER (day >= m) AS n_1,
           sum(amount) FILTER (amount > 0 AND day >= m - INTERVAL 2 MONTH) AS in_3, sum(amount) FILTER (amount < 0 AND day >= m - INTERVAL 2 MONTH) AS out_3,
           count(*) FILTER (day >= m - INTERVAL 2 MONTH) AS n_3,
           sum(amount) FILTER (amount > 0 AND day >= m - INTERVAL 5 MONTH) AS in_6, sum(amount) FILTER (amount < 0 AND day >= m - INTERVAL 5 MONTH) AS out_6,
           count(*) FILTER (day >= m - INTERVAL 5 MONTH) AS n_6,
           sum(amount) FILTER (amount > 0) AS in_12, sum(amount) FILTER (amount < 0) AS out_12, count(*) AS n_12,
           count(*) FILTER (category = 'SALARY' AND day >= m - INTERVAL 2 MONTH) AS salaries,
           count(*) FILTER (channel IN ('online', 'mobile') AND day >= m - INTERVAL 2 MONTH) AS digital
    FROM w JOIN mv ON mv.holder_id = w.holder_id AND day <= w.reference_date AND day >= m - INTERVAL 11 MONTH
    WHERE amount IS NOT NULL GROUP BY ALL
), means AS (
    SELECT w.holder_id, w.reference_date, avg(CAST(balance AS DOUBLE)) AS funding
    FROM w JOIN funding f ON f.holder_id = w.holder_id AND f.snapshot_date <= w.reference_date AND f.snapshot_date >= m - INTERVAL 2 MONTH
    GROUP BY ALL
)
SELECT w.holder_id, w.reference_date, target,
       coalesce(in_1, 0) AS in_sum_1m, coalesce(out_1, 0) AS out_sum_1m, coalesce(n_1, 0) AS cnt_1m,
       coalesce(in_3, 0) AS in_sum_3m, coalesce(out_3, 0) AS out_sum_3m, coalesce(n_3, 0) AS cnt_3m,
       coalesce(in_6, 0) AS in_sum_6m, coalesce(out_6, 0) AS out_sum_6m, coalesce(n_6, 0) AS cnt_6m,
       coalesce(in_12, 0) AS in_sum_12m, coalesce(out_12, 0) AS out_sum_12m, coalesce(n_12, 0) AS cnt_12m,
       CAST(coalesce(salaries, 0) > 0 AS INT) AS salary_flag_3m, CAST(coalesce(digital, 0) > 0 AS INT) AS digital_flag_3m, funding AS funding_avg_3m
FROM w LEFT JOIN sums USING (holder_id, reference_date) LEFT JOIN means USING (holder_id, reference_date)
