SELECT p.prod_l2_code, p.prod_l3_code, c.family_name AS prod_l3_code_detailed
FROM (SELECT DISTINCT prod_l2_code, prod_l3_code FROM balance_snapshots) p
LEFT JOIN product_catalog c ON p.prod_l3_code = c.prod_l3_code
