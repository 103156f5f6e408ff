WITH d AS (
  SELECT 'holder_id' AS column_name, COUNT(DISTINCT holder_id) AS d FROM feature_panel
  UNION ALL
  SELECT 'reference_date' AS column_name, COUNT(DISTINCT reference_date) AS d FROM feature_panel
  UNION ALL
  SELECT 'target' AS column_name, COUNT(DISTINCT target) AS d FROM feature_panel
  UNION ALL
  SELECT 'age' AS column_name, COUNT(DISTINCT age) AS d FROM feature_panel
  UNION ALL
  SELECT 'tenure_months' AS column_name, COUNT(DISTINCT tenure_months) AS d FROM feature_panel
  UNION ALL
  SELECT 'segment' AS column_name, COUNT(DISTINCT segment) AS d FROM feature_panel
  UNION ALL
  SELECT 'branch_area' AS column_name, COUNT(DISTINCT branch_area) AS d FROM feature_panel
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS column_name, COUNT(DISTINCT bal_sight_avg_3m) AS d FROM feature_panel
  UNION ALL
  SELECT 'bal_time_avg_3m' AS column_name, COUNT(DISTINCT bal_time_avg_3m) AS d FROM feature_panel
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS column_name, COUNT(DISTINCT bal_securities_avg_3m) AS d FROM feature_panel
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS column_name, COUNT(DISTINCT bal_managed_avg_3m) AS d FROM feature_panel
  UNION ALL
  SELECT 'loan_exposure' AS column_name, COUNT(DISTINCT loan_exposure) AS d FROM feature_panel
  UNION ALL
  SELECT 'mov_in_sum_3m' AS column_name, COUNT(DISTINCT mov_in_sum_3m) AS d FROM feature_panel
  UNION ALL
  SELECT 'mov_out_sum_3m' AS column_name, COUNT(DISTINCT mov_out_sum_3m) AS d FROM feature_panel
  UNION ALL
  SELECT 'mov_cnt_3m' AS column_name, COUNT(DISTINCT mov_cnt_3m) AS d FROM feature_panel
  UNION ALL
  SELECT 'pos_cnt_1m' AS column_name, COUNT(DISTINCT pos_cnt_1m) AS d FROM feature_panel
  UNION ALL
  SELECT 'atm_cnt_1m' AS column_name, COUNT(DISTINCT atm_cnt_1m) AS d FROM feature_panel
  UNION ALL
  SELECT 'salary_flag' AS column_name, COUNT(DISTINCT salary_flag) AS d FROM feature_panel
  UNION ALL
  SELECT 'card_spend_mean_6m' AS column_name, COUNT(DISTINCT card_spend_mean_6m) AS d FROM feature_panel
  UNION ALL
  SELECT 'util_ratio_1y' AS column_name, COUNT(DISTINCT util_ratio_1y) AS d FROM feature_panel
  UNION ALL
  SELECT 'days_since_last_login' AS column_name, COUNT(DISTINCT days_since_last_login) AS d FROM feature_panel
  UNION ALL
  SELECT 'complaints_cnt_12m' AS column_name, COUNT(DISTINCT complaints_cnt_12m) AS d FROM feature_panel
  UNION ALL
  SELECT 'income_est' AS column_name, COUNT(DISTINCT income_est) AS d FROM feature_panel
  UNION ALL
  SELECT 'ratio_metric' AS column_name, COUNT(DISTINCT ratio_metric) AS d FROM feature_panel
  UNION ALL
  SELECT 'constant_flag' AS column_name, COUNT(DISTINCT constant_flag) AS d FROM feature_panel
  UNION ALL
  SELECT 'legacy_code' AS column_name, COUNT(DISTINCT legacy_code) AS d FROM feature_panel
  UNION ALL
  SELECT 'ext_score' AS column_name, COUNT(DISTINCT ext_score) AS d FROM feature_panel
)
SELECT column_name FROM d WHERE d = 1
