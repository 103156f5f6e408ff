SELECT b.region_name, b.area_code, b.district_code, a.segment,
  CAST(COUNT(*) AS BIGINT) AS holders,
  CAST(COUNT(*) FILTER (WHERE a.status_code = '1') AS BIGINT) AS active_holders,
  CAST(COUNT(*) FILTER (WHERE a.open_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31') AS BIGINT) AS new_holders
FROM account_holders a LEFT JOIN branch_network b ON a.branch_code = b.branch_code
GROUP BY b.region_name, b.area_code, b.district_code, a.segment
