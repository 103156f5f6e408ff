SELECT a.holder_id, a.branch_code, b.branch_name, b.district_code, b.area_code, b.region_name
FROM account_holders a LEFT JOIN branch_network b ON a.branch_code = b.branch_code
