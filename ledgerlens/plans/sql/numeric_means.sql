SELECT AVG(CAST(principal AS DOUBLE)) AS avg_principal, AVG(annual_rate_pct) AS avg_annual_rate_pct,
  AVG(CAST(instalments AS DOUBLE)) AS avg_instalments, AVG(CAST(collateral_value AS DOUBLE)) AS avg_collateral_value
FROM loan_contracts
