SELECT l.contract_id, l.holder_id AS loan_holder_id, a.holder_id AS registry_holder_id, a.holder_code, a.full_name, a.segment
FROM loan_contracts l
JOIN account_holders a
  ON a.holder_code = LEFT(LPAD(regexp_replace(l.holder_code, '^\s+|\s+$', '', 'g'), 14, '0'), 14)
