SELECT holder_id, CAST(row_number() OVER (ORDER BY holder_id) AS BIGINT) AS sk FROM account_holders
