WITH mv AS (
    SELECT holder_id, CAST(booking_ts AS DATE) AS day, channel, region_name
    FROM movements LEFT JOIN account_holders USING (holder_id) LEFT JOIN branch_network USING (branch_code)
), ends AS (
    SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM mv
)
SELECT month_end, region_name, count(DISTINCT holder_id) AS active_90d,
       count(DISTINCT holder_id) FILTER (channel IN ('online', 'mobile') AND day > month_end - 30) AS digital_30d,
       count(DISTINCT holder_id) FILTER (channel = 'online' AND day > month_end - 30) AS online_30d,
       count(DISTINCT holder_id) FILTER (channel = 'mobile' AND day > month_end - 30) AS mobile_30d,
       count(DISTINCT holder_id) FILTER (channel IN ('online', 'mobile')) AS digital_90d,
       count(DISTINCT holder_id) FILTER (channel = 'online') AS online_90d,
       count(DISTINCT holder_id) FILTER (channel = 'mobile') AS mobile_90d
FROM ends JOIN mv ON day <= month_end AND day > month_end - 90
GROUP BY ALL
