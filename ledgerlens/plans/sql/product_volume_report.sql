WITH stock AS (
    SELECT holder_id, snapshot_date AS d, prod_l3_code, CAST(nullif(arg_max(coalesce(CAST(balance AS VARCHAR), ''), loaded_at), '') AS DECIMAL(16, 2)) AS balance
    FROM balance_snapshots GROUP BY ALL
), newest AS (SELECT max(d) AS l FROM stock), dates AS (SELECT DISTINCT d FROM stock), periods AS (
    SELECT l, max(d) FILTER (year(d) = year(l) - 1) AS last_end, count(*) FILTER (year(d) = year(l)) AS n,
           count(*) FILTER (year(d) = year(l) - 1 AND month(d) <= month(l)) AS n_last
    FROM dates, newest GROUP BY l
), sums AS (
    SELECT prod_l3_code, segment, last_end, n, n_last, count(DISTINCT holder_id) FILTER (d = l) AS holders,
           coalesce(sum(balance) FILTER (d = l), 0) AS volume, coalesce(sum(balance) FILTER (d = last_end), 0) AS volume_last,
           coalesce(sum(balance) FILTER (year(d) = year(l)), 0) AS this_year,
           coalesce(sum(balance) FILTER (year(d) = year(l) - 1 AND month(d) <= month(l)), 0) AS last_year
    FROM stock LEFT JOIN account_holders USING (holder_id), periods
    WHERE year(d) >= year(l) - 1 GROUP BY ALL
)
SELECT prod_l3_code, segment, business_area, family_name, holders, volume, CASE WHEN last_end IS NOT NULL THEN volume_last END AS volume_last_year_end,
       CAST(this_year AS DOUBLE) / nullif(n, 0) AS volume_avg_ytd, CAST(last_year AS DOUBLE) / nullif(n_last, 0) AS volume_avg_last_ytd
FROM sums LEFT JOIN product_catalog USING (prod_l3_code)
