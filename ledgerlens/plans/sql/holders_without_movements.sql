SELECT holder_id, status_code, open_date, close_date FROM account_holders a
WHERE NOT EXISTS (SELECT 1 FROM movements m WHERE m.holder_id = a.holder_id)
