SELECT DISTINCT m.movement_id, m.holder_id, m.booking_ts, m.value_date, m.category, m.reason_code, m.amount,
  upper(regexp_replace(m.currency, '^\s+|\s+$', '', 'g')) AS currency, m.channel, m.description, m.loaded_at,
  CAST(date_trunc('month', m.booking_ts) AS DATE) AS booking_month
FROM movements m
WHERE m.amount IS NOT NULL AND m.holder_id IN (SELECT holder_id FROM account_holders)
