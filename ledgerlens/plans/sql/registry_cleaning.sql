SELECT a.holder_id, a.holder_code,
  NULLIF(upper(regexp_replace(a.tax_code, '^\s+|\s+$', '', 'g')), '') AS tax_code_clean,
  upper(regexp_replace(regexp_replace(a.full_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS full_name_clean,
  a.segment, a.status_code, a.open_date, a.close_date, a.branch_code,
  a.branch_code IN (SELECT branch_code FROM branch_network) AS branch_known
FROM account_holders a
