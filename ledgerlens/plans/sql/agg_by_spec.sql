SELECT reference_date, branch_area,
  AVG(age) AS PNL_age_MEAN, var_samp(age) AS PNL_age_VAR,
  AVG(tenure_months) AS PNL_tenure_months_MEAN, MAX(tenure_months) AS PNL_tenure_months_MAX,
  AVG(salary_flag) AS PNL_salary_flag_MEAN
FROM feature_panel GROUP BY reference_date, branch_area
