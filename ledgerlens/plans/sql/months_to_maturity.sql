SELECT contract_id,
  CAST(12 * (year(maturity_date) - year(start_date)) + (month(maturity_date) - month(start_date)) AS INTEGER) AS months
FROM loan_contracts
