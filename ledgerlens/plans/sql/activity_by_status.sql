WITH marked AS (
    SELECT holder_id, reference_date, status_code,
           status_code IS NOT DISTINCT FROM lag(status_code) OVER w AND row_number() OVER w > 1 AS same
    FROM (SELECT DISTINCT holder_id, reference_date, status_code FROM holder_history)
    WINDOW w AS (PARTITION BY holder_id ORDER BY reference_date)
), periods AS (
    SELECT holder_id, reference_date AS valid_from,
           CAST(lead(reference_date) OVER (PARTITION BY holder_id ORDER BY reference_date) - INTERVAL 1 DAY AS DATE) AS valid_to, status_code
    FROM marked WHERE NOT same
), mv AS (
    SELECT DISTINCT ON (movement_id) movement_id, holder_id, CAST(booking_ts AS DATE) AS day, amount FROM movements
)
SELECT p.holder_id, valid_from, valid_to, status_code, count(movement_id) AS movements,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS amount_in, coalesce(sum(amount) FILTER (amount < 0), 0) AS amount_out
FROM periods p LEFT JOIN mv ON mv.holder_id = p.holder_id AND day >= valid_from AND day <= coalesce(valid_to, DATE '9999-12-31')
GROUP BY ALL
