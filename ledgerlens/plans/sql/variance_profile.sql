WITH v AS (
  SELECT 'target' AS column_name, var_samp(CASE WHEN CAST(CAST(target AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(target AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'age' AS column_name, var_samp(CASE WHEN CAST(CAST(age AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(age AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'tenure_months' AS column_name, var_samp(CASE WHEN CAST(CAST(tenure_months AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(tenure_months AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS column_name, var_samp(CASE WHEN CAST(CAST(bal_sight_avg_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(bal_sight_avg_3m AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'bal_time_avg_3m' AS column_name, var_samp(CASE WHEN CAST(CAST(bal_time_avg_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(bal_time_avg_3m AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS column_name, var_samp(CASE WHEN CAST(CAST(bal_securities_avg_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(bal_securities_avg_3m AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS column_name, var_samp(CASE WHEN CAST(CAST(bal_managed_avg_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(bal_managed_avg_3m AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'loan_exposure' AS column_name, var_samp(CASE WHEN CAST(CAST(loan_exposure AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(loan_exposure AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'mov_in_sum_3m' AS column_name, var_samp(CASE WHEN CAST(CAST(mov_in_sum_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(mov_in_sum_3m AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'mov_out_sum_3m' AS column_name, var_samp(CASE WHEN CAST(CAST(mov_out_sum_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(mov_out_sum_3m AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'mov_cnt_3m' AS column_name, var_samp(CASE WHEN CAST(CAST(mov_cnt_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(mov_cnt_3m AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'pos_cnt_1m' AS column_name, var_samp(CASE WHEN CAST(CAST(pos_cnt_1m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(pos_cnt_1m AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'atm_cnt_1m' AS column_name, var_samp(CASE WHEN CAST(CAST(atm_cnt_1m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(atm_cnt_1m AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'salary_flag' AS column_name, var_samp(CASE WHEN CAST(CAST(salary_flag AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(salary_flag AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'card_spend_mean_6m' AS column_name, var_samp(CASE WHEN CAST(CAST(card_spend_mean_6m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(card_spend_mean_6m AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'util_ratio_1y' AS column_name, var_samp(CASE WHEN CAST(CAST(util_ratio_1y AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(util_ratio_1y AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'days_since_last_login' AS column_name, var_samp(CASE WHEN CAST(CAST(days_since_last_login AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(days_since_last_login AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'complaints_cnt_12m' AS column_name, var_samp(CASE WHEN CAST(CAST(complaints_cnt_12m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(complaints_cnt_12m AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'income_est' AS column_name, var_samp(CASE WHEN CAST(CAST(income_est AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(income_est AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'ratio_metric' AS column_name, var_samp(CASE WHEN CAST(CAST(ratio_metric AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(ratio_metric AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'constant_flag' AS column_name, var_samp(CASE WHEN CAST(CAST(constant_flag AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(constant_flag AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'legacy_code' AS column_name, var_samp(CASE WHEN CAST(CAST(legacy_code AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(legacy_code AS DOUBLE) END) AS variance FROM feature_panel
  UNION ALL
  SELECT 'ext_score' AS column_name, var_samp(CASE WHEN CAST(CAST(ext_score AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(ext_score AS DOUBLE) END) AS variance FROM feature_panel
)
SELECT column_name, variance, COALESCE(variance = 0, FALSE) AS zero_variance FROM v
